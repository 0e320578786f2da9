"""Each query over a stored documents table, and the pipeline, against brute force on texts that the test makes up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
import xxhash

import corpus_pipeline
from meridian.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long, spans string, tokens string, row long, id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def make_documents():
    draw = random.Random(6)
    words = ["the", "of", "and", "Valve", "pump", "in", "a", "is", "née", "x#y", "to", "crew", "shift", "report", "it"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 160))) for _ in range(120)]
    texts = [t + " awful idiot scum" * 4 if i % 4 == 0 else t for i, t in enumerate(texts)]
    texts += texts[5:9] + [None, "", " \n\t", "word " * 30_000, "mail ann@example.org or 10.0.0.1\npassword = abcdefgh1234567"]
    return list(enumerate(texts))


DOCUMENTS = make_documents()
TEXTS = {i: t or "" for i, t in DOCUMENTS}


def write(spark, folder, rows):
    spark.createDataFrame([(i, t, "en", "web", len(t or ""), 7, "s", "t", 3, "k") for i, t in rows], SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i, _ in rows[:120]], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, " ".join(f"item{k}" for k in range(60)))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("documents"), DOCUMENTS)


def result(spark, folder, query):
    rows = {r["doc_id"]: r for r in query(spark, folder).collect()}
    assert set(rows) == set(TEXTS)
    return rows


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def part(i, parts):
    return zlib.crc32(str(i).encode()) % parts


def test_word_model_and_parts(spark, folder):
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in TEXTS.items()}
    counts = Counter(w for i, ws in tokens.items() if part(i, 7) != 2 for w in ws)
    total = sum(counts.values())
    for i, r in result(spark, folder, queries.language_model_scores).items():
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (part(i, 7) == 2, len(tokens[i]), sum(w in counts for w in tokens[i]), total)
        assert r["base_score"] == pytest.approx(expected) and r["score"] < 0


def test_fingerprints(spark, folder):
    for i, r in result(spark, folder, queries.near_duplicate_groups).items():
        words = WORD.findall(lower(TEXTS[i]))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        assert int(r["fingerprint"], 16) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r["component_id"] <= i


def test_pieces(spark, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())
    for i, r in result(spark, folder, queries.piece_ids).items():
        ids = model.encode(TEXTS[i])
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids)))


def test_quality_counts(spark, folder):
    for i, r in result(spark, folder, queries.quality_verdicts).items():
        words, lines = WORD.findall(TEXTS[i]), [line for line in TEXTS[i].split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(k, k + 3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", TEXTS[i])), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r["kept"])


def test_repeats_secrets_and_personal_data(spark, folder):
    words = {i: WORD.findall(t) for i, t in TEXTS.items()}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    for i, r in result(spark, folder, queries.repeated_passages).items():
        gone = set()
        for k in range(len(words[i]) - 34):
            if seen[tuple(words[i][k:k + 35])] > 1:
                gone.update(range(k, k + 35))
        assert (r["n_words"], r["n_removed"], r["kept_sha256"]) == (len(words[i]), len(gone), sha(" ".join(w for k, w in enumerate(words[i]) if k not in gone)))
    last = max(TEXTS)
    secret, private = (result(spark, folder, q) for q in (queries.secret_spans, queries.personal_data))
    start = TEXTS[last].index("password")
    assert secret[last]["n_assign"] == 1 and secret[last]["base_sha256"] == sha(f"assign:{start}:{len(TEXTS[last])}")
    assert private[last]["base_sha256"] == sha("email:5:20,ip:24:32") and sum(r["n_email"] + r["n_ip"] for r in private.values()) == 2


def test_shards(spark, folder):
    rows = result(spark, folder, queries.document_shards)
    assert all((r["size"], r["text_crc32"]) == (len(TEXTS[i].encode()) + 16, zlib.crc32(TEXTS[i].encode())) for i, r in rows.items())
    slots = sorted((r["shard"], r["slot"]) for r in rows.values())
    sizes = Counter(s for s, _ in slots)
    assert slots == [(s, k) for s in range(40) for k in range(sizes[s])] and max(sizes.values()) - min(sizes.values()) <= 1


def test_pipeline_takes_effect(spark, folder):
    toxic = result(spark, folder, queries.toxicity_scores)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) and r["held_out"] == (part(i, 4) == 2) for i, r in toxic.items())
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    clean = {i for i, r in toxic.items() if r["score"] < corpus_pipeline.TOXIC_FROM}
    assert kept and kept <= clean and len(kept & {5, 120}) <= 1  # a document and its copy


@pytest.mark.parametrize("query", [queries.personal_data, queries.piece_ids, queries.document_shards, queries.repeated_passages, queries.language_model_scores,
                                   queries.near_duplicate_groups, queries.quality_verdicts, queries.secret_spans, queries.benchmark_leaks,
                                   queries.toxicity_scores, corpus_pipeline.run])
def test_empty_table(spark, tmp_path, query):
    assert query(spark, write(spark, tmp_path, [])).collect() == []
