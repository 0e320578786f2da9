"""Fixed vocabulary of the hub: the eight domains, their aliases and features.

These values define how columns are recognised and which features a domain owns;
results depend on them, so they are stated here once, in registry order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eight business domains, in their fixed display order.
DOMAINS = ["assets", "operations", "quality", "maintenance",
           "inventory", "workforce", "finance", "customers"]

# Keyword aliases per domain, in registry order; the first alias (in this order,
# domain by domain) found inside a column name decides the column's domain.
DOMAIN_ALIASES = {
    "assets": ["asset", "machine", "equipment", "device", "tower", "vehicle", "aircraft",
               "engine", "unit", "resource", "plant", "node", "server"],
    "operations": ["production", "output", "throughput", "units_produced", "volume",
                   "operation", "run", "trips", "sessions", "calls", "tasks", "jobs",
                   "flight_hours", "sorties", "transactions"],
    "quality": ["defect", "failure", "reject", "scrap", "complaint", "sla", "breach",
                "error", "fault", "inspection", "quality", "ncr", "incident"],
    "maintenance": ["maintenance", "repair", "downtime", "service", "servicing", "breakdown",
                    "outage", "mttr", "mtbf", "overhaul", "cycle"],
    "inventory": ["inventory", "stock", "material", "spare", "parts", "supply", "consumable",
                  "warehouse", "quantity_on_hand", "reorder"],
    "workforce": ["workforce", "staff", "employee", "crew", "headcount", "shift",
                  "attendance", "labor", "labour", "operator", "personnel", "worker"],
    "finance": ["finance", "revenue", "cost", "spend", "expense", "bill", "billing", "amount",
                "price", "margin", "budget", "fee", "payment", "invoice"],
    "customers": ["customer", "subscriber", "student", "client", "patient", "account",
                  "member", "user", "consumer", "tenant", "buyer"],
}

# Declared features per domain: (feature name, aggregation, needs a time column).
REGISTRY_FEATURES = {
    "assets": [("asset_count", "distinct_count", False), ("avg_utilization", "avg", False),
               ("max_load", "max", False), ("availability_rate", "rate", False)],
    "operations": [("total_output", "sum", False), ("avg_output", "avg", False),
                   ("output_trend", "trend", True), ("peak_output", "max", False)],
    "quality": [("defect_count", "sum", False), ("defect_rate", "rate", False),
                ("defect_trend", "trend", True), ("worst_offender", "max", False)],
    "maintenance": [("total_downtime", "sum", False), ("avg_repair_time", "avg", False),
                    ("downtime_trend", "trend", True), ("maintenance_events", "count", False)],
    "inventory": [("total_stock", "sum", False), ("avg_stock_level", "avg", False),
                  ("stock_variance", "variance", False), ("low_stock_min", "min", False)],
    "workforce": [("headcount", "distinct_count", False), ("total_hours", "sum", False),
                  ("avg_hours", "avg", False), ("attendance_rate", "rate", False)],
    "finance": [("total_revenue", "sum", False), ("total_cost", "sum", False),
                ("avg_value", "avg", False), ("value_trend", "trend", True),
                ("value_variance", "variance", False)],
    "customers": [("customer_count", "distinct_count", False), ("repeat_rate", "rate", False),
                  ("churn_proxy", "rate", False), ("new_customers", "count", False)],
}

# Column-name tokens that mark a time column at onboarding.
TIME_TOKENS = ["date", "time", "timestamp", "_at", "_on"]
# Column-name tokens that let profiling try a datetime type.
DATETIME_HINT_TOKENS = ["date", "time", "timestamp", "_at", "_on", "dt"]

# Edge strength words and their integer weights; anything else weighs 2.
STRENGTH_WEIGHTS = {"critical": 5, "strong": 4, "medium": 3, "weak": 2, "very_weak": 1}

# Mapping roles accepted in a confirmed mapping.
ROLES = ["metric", "entity", "skip"]

# Severity rank used for alert ordering.
SEVERITY_ORDER = {"high": 0, "medium": 1, "low": 2}


def domains_frame(spark: SparkSession) -> DataFrame:
    """The eight domains with their 1-based display order (a fixed 8-row table)."""
    return spark.createDataFrame([(d, i + 1) for i, d in enumerate(DOMAINS)],
                                 "domain string, domain_order int")


def aliases_frame(spark: SparkSession) -> DataFrame:
    """All aliases with their domain and global registry position (``alias_ord``)."""
    rows, pos = [], 0
    for domain in DOMAINS:
        for alias in DOMAIN_ALIASES[domain]:
            rows.append((alias, domain, pos))
            pos += 1
    return spark.createDataFrame(rows, "alias string, domain string, alias_ord int")


def registry_features_frame(spark: SparkSession) -> DataFrame:
    """Declared registry features: one row per (domain, feature)."""
    rows = [(d, name, agg, needs_time, i)
            for d in DOMAINS for i, (name, agg, needs_time) in enumerate(REGISTRY_FEATURES[d])]
    schema = T.StructType([
        T.StructField("domain", T.StringType()), T.StructField("feature_name", T.StringType()),
        T.StructField("aggregation", T.StringType()), T.StructField("requires_time", T.BooleanType()),
        T.StructField("feature_ord", T.IntegerType())])
    return spark.createDataFrame(rows, schema)
