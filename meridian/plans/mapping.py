"""Mapping jobs over the stored confirmed mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.model import registry_features_frame
from meridian.operators import mapping as M
from meridian.sources.tables import read_table


def mapping_validation(spark: SparkSession, base: str) -> DataFrame:
    return M.mapping_validation(read_table(spark, base, "mapping_entries"))


def current_mapping_config(spark: SparkSession, base: str) -> DataFrame:
    return M.current_mapping_config(read_table(spark, base, "mapping_entries"))


def domain_coverage(spark: SparkSession, base: str) -> DataFrame:
    return M.domain_coverage(read_table(spark, base, "mapping_entries"), read_table(spark, base, "datasets"))


def dataset_listing(spark: SparkSession, base: str) -> DataFrame:
    datasets = read_table(spark, base, "datasets")
    return M.dataset_listing(datasets, M.domain_coverage(read_table(spark, base, "mapping_entries"), datasets))


def feature_records(spark: SparkSession, base: str) -> DataFrame:
    return M.feature_records(read_table(spark, base, "mapping_entries"), registry_features_frame(spark))


def unknown_domain_buckets(spark: SparkSession, base: str) -> DataFrame:
    return M.unknown_domain_buckets(read_table(spark, base, "readings"), read_table(spark, base, "mapping_entries"))

