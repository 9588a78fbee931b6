"""Every corpus operator on a few documents, odd ones included, against plain
Python that does the same the long way."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rentlens.llm import queries as Q
from rentlens.llm.decontamination import find_contamination
from rentlens.llm.near_duplicates import (SIMILARITY, group_near_duplicates,
                                          shingle_frequencies, similarity, without_near_duplicates)
from rentlens.llm.repeats import remove_repeats
from rentlens.llm.token_counts import count_tokens
from rentlens.llm.token_files import open_folder, resolve_folder
from rentlens.llm.toxicity import fit_toxicity_model, learn_terms

PASSAGE = " ".join(f"shared{k}" for k in range(30))
LONG = " ".join(f"word{k % 701} x{k}" for k in range(6000))
# Invented texts: copies, near copies, quoted and misspelled abuse, odd characters.
TEXTS = [
    None, "", " \n\t ", "...", "one", "a <|endoftext|> b", "ünï cødé 漢字 ½   x",
    PASSAGE, f"Before it {PASSAGE}, and after", f"{PASSAGE} {PASSAGE}", PASSAGE.upper(),
    LONG, LONG, LONG.replace("x77 ", "y77 "), "same words " * 400,
    "you are an idiot and a loser", "The word idiot", *(f"plain text number {k}" for k in range(9)),
]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(10 * i, t, ("en", "de", None)[i % 3], None, len(t or ""), "clash")
            for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    marks = [(10 * i, i % 2, int("idiot" in (t or "")) if i % 5 else None)
             for i, t in enumerate(TEXTS)]
    spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    items = [(1, " ".join(PASSAGE.split()[5:18])), (2, "Plain, TEXT"), (2, "plain text"),
             (3, None), (4, "..."), (None, "number 3"), (5, " ".join(PASSAGE.split()[:9]))]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(
        f"{root}/benchmark.parquet")
    return root


def texts():
    return {10 * i: t or "" for i, t in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def token_ids():
    tok = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: tok.encode(t, add_special_tokens=False).ids for i, t in texts().items()}


def rows_by_id(df):
    rows = df.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts())
    return {r.doc_id: r for r in rows}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts_equal_the_tokenizer(spark, folder, token_ids):
    for i, r in rows_by_id(Q.document_token_counts(spark, folder)).items():
        assert (r.n_bytes, r.n_tokens) == (len(texts()[i].encode()), len(token_ids[i]))
        assert r.over_limit == (r.n_tokens > 1024)


def test_sequence_files_hold_all_tokens_in_order(spark, folder, token_ids):
    got, start = rows_by_id(Q.token_sequence_files(spark, folder)), 0
    for i in sorted(got):
        ids = token_ids[i] + [2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)


def test_packing_places_every_piece_once(spark, folder, token_ids):
    rows = Q.packed_sequences(spark, folder).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts())
    for i, own in pieces.items():
        ids, start = token_ids[i] + [2], 0
        for k, r in enumerate(sorted(own, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, start)
            assert r.ids_crc32 == crc(ids[start:start + r.length])
            start += r.length
        assert start == len(ids)
    for own in sequences.values():
        end = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024


def test_shards_are_gapless_and_even(spark, folder):
    shards = defaultdict(list)
    for r in rows_by_id(Q.document_shards(spark, folder)).values():
        shards[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    sizes = [len(shards[k]) for k in range(8)]
    assert max(sizes) - min(sizes) <= 1


def test_contamination_equals_comparing_all_windows(spark, folder):
    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    windows = []
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = words(r.text)
        n = min(10, len(w))
        windows += [(r.item_id, w[k:k + n]) for k in range(len(w) - n + 1) if n]
    for i, r in rows_by_id(Q.benchmark_contamination(spark, folder)).items():
        w, hit, items = words(texts()[i]), set(), set()
        for item, window in windows:
            for k in range(len(w) - len(window) + 1):
                if w[k:k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    items |= {str(item)} if item is not None else set()
        assert (r.n_words, r.n_hit, r.n_items) == (len(w), len(hit), len(items))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()


def test_repeats_equal_comparing_all_windows(spark, folder):
    got, seen = rows_by_id(Q.repeated_passages(spark, folder)), set()
    for i in sorted(got):
        w, gone = re.findall("[^\x20\x09-\x0D]+", texts()[i]), set()
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            if window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_near_duplicates_meet_in_one_group(spark, folder):
    group = {i: r.group_id for i, r in rows_by_id(Q.near_duplicate_groups(spark, folder)).items()}
    by_text = {t: 10 * i for i, t in reversed(list(enumerate(TEXTS)))}
    first = by_text[LONG]
    assert {i for i, g in group.items() if g == first} == {first, first + 10, first + 20}
    assert group[by_text[PASSAGE.upper()]] == by_text[PASSAGE]
    assert all(group[i] == i for i, t in texts().items() if not re.search(r"\w", t))


def test_one_row_of_each_group_stays(spark):
    rows = [(1, PASSAGE, "a"), (1, PASSAGE, "a"), (2, PASSAGE.upper(), "b"), (2, "a text of its own", "c"),
            (None, PASSAGE, "d"), (None, "no id", "e"), (3, None, "f"), (4, "", "g"), (5, "", "h")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, node string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.node for r in kept.collect()) == list("acefgh")


def test_fingerprints_follow_the_text(spark, folder):
    got = rows_by_id(Q.document_fingerprints(spark, folder))
    order = sorted(got, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        t, third = texts()[i], len(texts()[i]) // 3
        edited = t[:len(t) - third] + texts()[after][:third]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(t) and 0 <= got[i].near_next <= 1
        assert (got[i].fingerprint == got[after].fingerprint) == (t == texts()[after])
        if len(t) > 1000:
            assert got[i].near_edited > 0.5


def test_scores_cover_all_documents(spark, folder):
    for r in rows_by_id(Q.document_toxicity(spark, folder)).values():
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    for i, r in rows_by_id(Q.document_languages(spark, folder)).items():
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts()[i]))


QUERIES = [Q.document_languages, Q.document_token_counts, Q.document_toxicity,
           Q.benchmark_contamination, Q.document_shards, Q.packed_sequences,
           Q.near_duplicate_groups, Q.document_fingerprints, Q.token_sequence_files,
           Q.repeated_passages]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_and_repeated_rows(spark, folder, tmp_path, query):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    twice = docs.where("doc_id < 100").withColumn(
        "doc_id", F.when(F.col("doc_id") > 20, F.col("doc_id")))
    for name, rows in (("none", docs.limit(0)), ("twice", twice.union(twice))):
        for table in ("labels", "benchmark"):
            spark.read.parquet(f"{folder}/{table}.parquet").limit(99 * (name != "none")) \
                .write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert query(spark, f"{tmp_path}/{name}").count() == rows.count()


def test_pipeline_keeps_the_columns_of_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    first = 10 * TEXTS.index(LONG)
    assert first in ids and first + 10 not in ids and 10 * TEXTS.index(PASSAGE) not in ids


@pytest.mark.parametrize("marks", [[], [(10, None)], [(-1, 1)], [(10 * i, 1) for i in range(26)]])
def test_no_document_is_dropped_if_labels_teach_nothing(spark, folder, tmp_path, marks):
    spark.createDataFrame(marks, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == len(TEXTS)


def test_a_sample_of_the_labels_does_not_move_the_scores(spark):
    # Invented texts: one in nine is toxic, and none says why.
    docs = spark.range(1800).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 9 = 0) AS toxic")
    for per_label in (6000, 150):
        score = fit_toxicity_model(docs, labels, per_label).score("any text")
        assert abs(score - 1 / 9) < 0.03


def test_rare_quoted_and_single_words_are_learned(spark):
    # Invented texts: "vilename" is rare, "badword" also quoted, "slurry" stands alone.
    rows = [(f"note {k} calls him a {'vilename' if k < 20 else 'badword'} n{k}", 1)
            for k in range(3000)]
    rows += [(f"note {k} reports {'the word badword' if k % 10 == 0 else 'nothing'} n{k}", 0)
             for k in range(3000)]
    rows += [(f"slurry s{k}", 1) for k in range(30)]
    terms = learn_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert {"vilename$", "badword$", "slurry$"} <= set(terms)
    assert not {"note$", "nothing$", "word$"} & set(terms)


def test_terms_are_found_inside_scripts_without_spaces(spark):
    # Invented clauses: the made-up term stands at another place in each toxic one.
    rng = np.random.default_rng(5)
    rows = []
    for k in range(1200):
        clause = "".join(map(chr, rng.integers(0x4E00, 0x4E80, 12)))
        at = int(rng.integers(1, 12))
        rows.append((k, clause[:at] + "病狗" * (k % 3 == 0) + clause[at:], int(k % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity_model(docs, docs.select("doc_id", "toxic"))
    assert model.score("花鸟病狗石木山川") > 0.5 > model.score("花鸟石木山川病")
    assert model.score("hello 花鸟,石病狗") > 0.5 > model.score("hello 花鸟,石")


@pytest.mark.parametrize("own, threshold", [(12, SIMILARITY), (20, SIMILARITY), (30, SIMILARITY),
                                            (36, 0.7)])
def test_no_link_is_lost_in_a_family_of_texts(spark, own, threshold):
    # Invented texts from one template; neighbours also share some of their own words.
    rng = np.random.default_rng(own)
    base = [f"base{k}" for k in range(100)]
    family = []
    for k in range(150):
        shared = rng.integers(0, own)
        family.append(" ".join(base + [f"pair{k // 2}x{j}" for j in range(shared)]
                               + [f"own{k}x{j}" for j in range(own - shared)]))
    docs = spark.createDataFrame(list(enumerate(family)), "doc_id bigint, text string")
    a, b = np.triu_indices(len(family), 1)
    alike = similarity([family[i] for i in a], [family[i] for i in b],
                       shingle_frequencies(docs)) >= threshold
    group = list(range(len(family)))
    for i, j in zip(a[alike], b[alike]):
        group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {r.doc_id: r.group_id for r in group_near_duplicates(docs, threshold).collect()}
    assert [got[i] for i in range(len(family))] == group


def test_repeated_ids_lose_the_same_words_in_any_partitioning(spark):
    # Made-up rows: texts that open alike under one id or none, and copies of them.
    opening = " ".join(f"w{k}" for k in range(25))
    rows = [(5, f"{opening} a"), (5, f"{opening} b"), (None, f"{opening} c"), (None, f"{opening} d"),
            (9, PASSAGE), (9, f"{PASSAGE} e"), (9, PASSAGE), (7, "own words")]
    for earlier in ([], [(1, f"x {opening}")]):
        docs = spark.createDataFrame(rows + earlier, "doc_id bigint, text string")
        seen = set()
        for parts, group_bytes, fan in ((1, 1 << 24, 512), (9, 1 << 24, 512), (4, 20, 3), (9, 20, 2)):
            got = remove_repeats(docs.repartition(parts), group_bytes, fan)
            seen.add(tuple(sorted((str(r.doc_id), r.text, r.n_removed) for r in got.collect())))
        assert len(seen) == 1
        cut = {text: n for _, text, n in seen.pop()}
        assert cut["c"] == cut["d"] == 25 and cut[PASSAGE] == 0
        assert ("a" in cut) == ("b" in cut) == bool(earlier)


def test_counts_are_kept_between_runs(spark, tmp_path):
    def counted(texts):
        docs = spark.createDataFrame([(t, "own") for t in texts], "text string, digest string")
        got = count_tokens(docs, Q.tokenizer(), str(tmp_path))
        assert got.columns == ["digest", "n_bytes", "n_tokens"] and got.count() == len(texts)
        return spark.read.parquet(str(tmp_path)).count()
    assert counted(["a", "b", "a", None, ""]) == 3
    assert counted(["a", "b"]) == 3 and counted(["c", "a", "c"]) == 4


def test_contamination_is_the_same_in_blocks(spark, folder):
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    items = items.union(items.limit(1).join(spark.range(50)).select("id", "text"))
    once, blocks = (sorted(((r.doc_id, r.found) for r in find_contamination(
        docs, items, block_bytes=n, name="found").select("doc_id", "found").collect()), key=repr)
        for n in (1 << 26, 100))
    assert once == blocks and any(found.n_hit for _, found in once)


def test_files_go_where_spark_writes(spark):
    assert resolve_folder(spark, "s3a://bucket/a") == "s3a://bucket/a"
    assert resolve_folder(spark, "/data/a b") == "file:///data/a b"
    for path in ("/data/x", "file:/data/x", "file:///data/x"):
        assert open_folder(path)[1] == "/data/x"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "viewfs://cluster/")
    conf.set("fs.viewfs.mounttable.cluster.link./data", "file:///tmp")
    try:
        assert resolve_folder(spark, "/data/x") == "viewfs://cluster/data/x"
    finally:
        conf.set("fs.defaultFS", before)
