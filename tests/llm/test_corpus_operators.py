"""Corpus operators against brute-force versions, round trips and odd rows, on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import (byte_bpe, decontaminate, language_id, near_duplicates, perplexity, personal_data, pieces,
                          quality_rules, token_files, toxicity, url_rules)
from tidemark.llm import text as T
from tidemark.llm.components import components
from tidemark.session import limit_arrow_batches, new_folder

SCHEMA = "doc_id long, text string, lang string, source string, label string"
WORDS = [a + b for a in ("ba", "ro", "mi", "ket", "sul", "ter") for b in ("na", "lo", "vi", "dor", "pam", "gi")]


def prose(seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts and odd ones; ``label`` clashes with a name that operators use themselves."""
    rows = [(i, prose(i), "xx", "web", "own") for i in range(60)]
    copy = prose(3).split()
    copy[40] = "changed"
    rows += [(100, prose(3), "xx", None, None), (101, " ".join(copy), None, "web", "own"), (102, None, None, None, None),
             (103, "", "xx", "web", "own"), (104, " \n\t ", "xx", "web", "own"), (105, "Two words", "xx", "web", "own"),
             (106, "two WORDS", "xx", "web", "own"), (107, "äöü 漢字 🤷 don't " * 500, "yy", "web", "own"),
             (None, "no id but text", "xx", "web", "own"), (5, prose(5), "xx", "web", "own")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, 1, 0) for i in range(60)] + [(None, 1, 1), (7, None, None), (999, 0, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def empty(df):
    return df.sparkSession.createDataFrame([], df.schema)


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(zip(*(words[i:] for i in range(size)))) if len(words) >= size else frozenset([tuple(words)] if words else [])


def test_near_duplicates_match_all_pairs(docs):
    sets = {r.doc_id: shingles(r.text, 4) for r in docs.collect() if r.doc_id is not None}
    root = {i: i for i in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicates(docs, words=4).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(s), root[i]) for i, s in sets.items()}
    assert root[100] == root[101] == 3 and root[106] == 105
    assert near_duplicates.near_duplicates(empty(docs)).count() == 0


def test_groups_with_texts_that_only_partly_resemble_each_other(spark):
    base = prose(900, 150).split()
    rows = []
    for i in range(120):
        draw = random.Random(i)
        own = [w if draw.random() > (i % 12) / 100 else f"w{i}x{k}" for k, w in enumerate(base)]
        rows.append((i, " ".join(own)))
    sets = [shingles(t, 4) for _, t in rows]
    root = list(range(120))
    for _ in range(6):
        for a in range(120):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4)
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(root))


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 50), (61, 60), (60, 61), (62, 60)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 31)} | {61: 60, 62: 60}


def test_bpe_equals_the_library_and_decodes_to_the_text(docs):
    tokens = byte_bpe.read_ranks(f"{pieces.tokenizer_folder()}/{byte_bpe.RANK_FILE}")
    library = tiktoken.Encoding("own", pat_str=pieces.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    texts = [r.text for r in docs.collect()] + ["a" * 700, "x  \x1cy  z's", "<|endoftext|>"]
    pairs = byte_bpe.BytePairs(tokens)
    for text, raw in zip(texts, pieces.PieceEncoder(pairs.encode_pieces).texts(pa.array(texts)), strict=True):
        assert pieces.ids_array(raw).tolist() == library.encode_ordinary(text or "")
        assert pairs.decode(raw) == (text or "").encode()
    row = byte_bpe.encode_documents(docs).where("doc_id = 102").first()
    assert row.n_tokens == 0 and row.token_ids == [] and row.ids_sha256 == row.decoded_sha256


def test_passages_are_found_and_removed(spark, docs):
    passage = " ".join(prose(7).split()[20:34])
    benchmark = spark.createDataFrame([(1, passage.upper()), (2, "two, words!"), (3, None), (4, "..."), (None, passage), (1, passage)],
                                      "item_id long, text string")
    whole = decontaminate.find_passages(docs, benchmark)
    parts = decontaminate.find_passages(docs, benchmark, max_set_bytes=1)

    def summary(found):
        hits = found.select("doc_id", decontaminate.hit_words(F.col("passages")).alias("n"), decontaminate.hit_items(F.col("passages")).alias("i"))
        return {r.doc_id: (r.n, r.i) for r in hits.where("n > 0").collect()}
    assert summary(whole) == summary(parts) == {7: (14, ["1"]), 105: (2, ["2"]), 106: (2, ["2"])}
    assert decontaminate.without_passages(whole).count() == docs.count() - 3
    cut = decontaminate.without_passages(whole, spans_only=True).where("doc_id = 7").first().text
    assert cut.split() == prose(7).split()[:20] + prose(7).split()[34:]
    assert decontaminate.find_passages(docs, empty(benchmark)).where("size(passages) > 0").count() == 0


def test_token_files_return_every_document_by_key(spark, docs):
    path = new_folder(spark, "tokens")
    rows = token_files.token_table(docs, path).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == sorted({r.doc_id for r in docs.collect()} - {None})
    assert next(r for r in rows if r.doc_id == 102).ids_crc32 == zlib.crc32(np.array([2], "<u4").tobytes())
    index = spark.read.parquet(f"{path}-index")
    wanted = spark.createDataFrame([(3,), (3,), (107,), (-5,), (None,)], "doc_id long")
    found = token_files.read_ids(spark, path, token_files.look_up(wanted, index), np.dtype("<u2")).collect()
    ids = {r.key: r.token_ids for r in found}
    assert set(ids) == {3, 107} and all(x[-1] == token_files.END_ID for x in ids.values())
    tokens = byte_bpe.read_ranks(f"{pieces.tokenizer_folder()}/{byte_bpe.RANK_FILE}")
    assert b"".join(tokens[i] for i in ids[3][:-1]).decode() == prose(3)
    assert token_files.token_table(empty(docs), new_folder(spark, "none")).count() == 0


def test_perfect_seeds_fill_every_slot():
    for n in (1, 2, 17, 1500):
        h = token_files._hash_keys(np.arange(n) * 7 - 3)
        seeds = token_files.perfect_seeds(h)
        assert sorted(token_files._slots(h, seeds[(h % np.uint64(len(seeds))).astype(np.int64)], n)) == list(range(n))


def test_perplexity_drops_noise_and_probabilities_sum_to_one(spark, docs, labels):
    noise = spark.createDataFrame([(500, "#$ QQ%% zz@@ " * 40, "xx", "web", "own")], SCHEMA)
    kept = {r.doc_id: r.kept for r in perplexity.perplexity_filter(docs.union(noise), labels).collect()}
    assert not kept[500] and all(kept[i] for i in range(60)) and kept[102] and kept[103]
    counts = perplexity.gram_counts(docs, "text").persist()
    contexts = counts.select(F.expr(f"gram div {perplexity.SYMBOLS}").alias("context")).distinct()
    every = contexts.crossJoin(spark.range(perplexity.SYMBOLS)).select((F.col("context") * perplexity.SYMBOLS + F.col("id")).alias("gram"))
    table = perplexity.kneser_ney(counts, every).toPandas()
    assert len(table) == contexts.count() * perplexity.SYMBOLS
    assert np.allclose(np.exp(table.logp.astype(float)).groupby(table.gram // perplexity.SYMBOLS).sum(), 1, atol=0.001)
    assert perplexity.perplexity_filter(docs, empty(labels)).where("kept").count() == docs.count()


def test_perplexity_tells_all_bytes_apart_and_joins_large_tables(spark, docs):
    learned = spark.createDataFrame([("route 1111 to PARIS " * 20,)], "text string")
    asked = spark.createDataFrame([(1, "route 1111 to PARIS"), (2, "route 7777 to PARIS"), (3, "route 1111 to QUITO"), (4, "tiny"), (5, None),
                                   (5, "route 1111 to PARIS")], "doc_id long, text string").union(docs.select("doc_id", "text"))
    table = perplexity.kneser_ney(perplexity.gram_counts(learned, "text"), perplexity.gram_counts(asked, "text")).persist()
    small, large = (sorted(perplexity.perplexities(asked, perplexity.Model(table, limit), "text", ["doc_id", "text"]).collect(), key=str)
                    for limit in (1_000_000, 0))
    assert [r[:2] for r in small] == [r[:2] for r in large] and len(small) == asked.count()
    assert [r.perplexity or 0 for r in small] == pytest.approx([r.perplexity or 0 for r in large], rel=1e-4)
    found = {r.text: r.perplexity for r in small}
    assert found["route 1111 to PARIS"] * 1.5 < min(found["route 7777 to PARIS"], found["route 1111 to QUITO"]) and found["tiny"] is None


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults among ordinary words.
    insults = ["grobnik", "zzkfudge", "wormquat"]

    def text(i: int) -> str:
        words = prose(i).split()
        if i % 3 == 0:
            words[10::20] = random.Random(i).choices(insults, k=len(words[10::20]))
        return " ".join(words)
    docs = spark.createDataFrame([(i, text(i)) for i in range(600)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity.toxicity(docs, toxicity.train(docs, labels)).collect()}
    right = sum(scored[i].predicted == int(i % 3 == 0) for i in range(400, 600))
    assert right >= 195 and scored[900].predicted == scored[901].predicted == 0
    none = toxicity.toxicity(docs, toxicity.train(docs, empty(labels)))
    assert none.where("predicted = 1").count() == 0


def test_personal_data_spans_and_redaction(spark):
    # Made-up addresses, numbers and cards.
    texts = ["Write to ann.b@mail.example.org, or +1 (555) 010-9999.", "ip 10.0.0.255 and 300.1.1.1", "card 4111 1111 1111 1111 not 4111111111111112",
             None, "", "ä🤷 x@y.z_c@d.e", "\u0001 a@b.c \u0002"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: r.s for r in found.select("doc_id", personal_data.joined(F.col("base_spans")).alias("s")).collect()}
    assert spans == {0: "email:9:31,phone:36:53", 1: "ip:3:13", 2: "card:5:24", 3: "", 4: "", 5: "email:3:8,email:8:14", 6: "email:2:7"}
    clean = {r.doc_id: r.t for r in found.select("doc_id", personal_data.redacted(F.col("text"), F.col("base_spans")).alias("t")).collect()}
    assert clean[0] == "Write to [EMAIL], or [PHONE]." and clean[3] is None and clean[5] == "ä🤷 [EMAIL][EMAIL]"


def test_cards_with_all_digits_apart_are_found(spark):
    # A made-up card number.
    card = "4111111111111111"
    docs = spark.createDataFrame([(f"a {mark.join(card)} b",) for mark in " -"], "text string")
    found = personal_data.find_personal_data(docs).select("n_card", personal_data.redacted(F.col("text"), F.col("spans")))
    assert [tuple(r) for r in found.collect()] == [(1, "a [CARD] b")] * 2


def test_secrets_and_near_misses_are_redacted(spark):
    # Made-up secrets, card and phone numbers.
    def secret(i: int) -> str:
        return f"{random.Random(i).getrandbits(160):040x}"
    texts = [f'{prose(i, 12)} token = "{secret(i)}" {prose(i, 5)}' for i in range(40)]
    texts += [f"see {secret(99)} there", "pay 4111111111111112 now", "ring (555) 010-9999 now", "the long_name_of_a_setting_2 stays", "on 2024-01-15 it was"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    clean = {r.doc_id: r.t for r in found.select("doc_id", personal_data.redacted(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert all(clean[i] == f'{prose(i, 12)} token = "[CREDENTIAL]" {prose(i, 5)}' for i in range(40))
    assert [clean[i] for i in range(40, 45)] == ["see [CREDENTIAL] there", "pay [NUMBER] now", "ring [NUMBER] now", texts[43], texts[44]]
    alone = personal_data.find_personal_data(docs.where("doc_id = 0")).select(personal_data.joined(F.col("spans"))).first()[0]
    assert alone.startswith("credential:")


def test_url_rules_are_mined_and_listed_ones_win(spark):
    urls = [(f"http://shop{i % 3}.example.net/{'win' if i % 2 else 'news'}/{i}", i % 2 == 1) for i in range(200)]
    labelled = spark.createDataFrame(urls, "url string, blocked boolean")
    pages = spark.createDataFrame([(1, "https://New.Example.net/win/5?x"), (2, "http://a.example.net/news/5#t"), (3, None), (4, "nourl"),
                                   (5, "http://b.example.org/win/1"), (5, "http://b.example.org/win/1")], "page_id long, url string")
    got = url_rules.judge_urls(pages, labelled, [("allow", "org", "/"), ("block", "example.org", "/x")]).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got if r.rule is None) == [
        (1, "new.example.net", "/win/5", None, "block"), (2, "a.example.net", "/news/5", None, "allow"),
        (3, "", "", None, "allow"), (4, "", "", None, "allow")]
    assert [(r.rule, r.verdict) for r in got if r.page_id == 5] == [("org/", "allow")] * 2
    assert url_rules.judge_urls(pages, empty(labelled), [("allow", "org", "/")]).where("verdict = 'block'").count() == 0


def test_languages_on_held_out_texts(spark):
    stems = {"aa": "kal mor tin", "bb": "ouch eau vre", "cc": "schl ung keit"}

    def text(lang: str, i: int) -> str:
        return " ".join("".join(random.Random(i * 99 + k).choices(stems[lang].split(), k=2)) for k in range(30))
    rows = [(i, text(lang, i), lang) for i in range(60) for lang in stems] + [(900, None, "aa"), (901, "12 !?", "bb"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.train(docs.where("doc_id < 40"))).collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 900)
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}
    assert language_id.identify(docs, language_id.train(empty(docs))).where("lang_pred != 'und'").count() == 0


def test_quality_rules_count_and_judge(spark, docs, labels):
    odd = spark.createDataFrame([(500, "one two three four five\n" * 4 + "\n\n", "xx", "web", "own"),
                                 (501, " ".join(w.upper() + "!!%" for w in prose(77).split()), "xx", "web", "own")], SCHEMA)
    got = {r.doc_id: r for r in quality_rules.quality_rules(docs.union(odd), labels).collect()}
    r = got[500]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (20, 76, 0, 3, 20, True)
    assert got[102].n_words == 0 and not got[102].kept and got[501].n_symbols == 80
    assert not got[501].kept and all(got[i].kept for i in range(60))


def test_secrets_and_numbers_of_any_length_are_redacted_whole(spark):
    secret, digits = "0123456789abcdef" * 300, "12 34 " * 200       # made up for this test
    docs = spark.createDataFrame([(1, f"token = {secret} end"), (2, f"call {digits}end")], "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    texts = {r.doc_id: r.t for r in found.select("doc_id", personal_data.redacted(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert texts == {1: "token = [CREDENTIAL] end", 2: "call [NUMBER] end"}


def test_sketches_never_differ_in_more_bits_than_the_sets_in_shingles():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 2**63, 300).astype(np.uint64)
    for changed in (0, 1, 20, 150, 300):
        other = np.unique(np.concatenate([base[changed:], draw.integers(0, 2**63, changed).astype(np.uint64)]))
        changed_bits = near_duplicates.sketch(np.unique(base)) ^ near_duplicates.sketch(other)
        bits = int(np.bitwise_count(changed_bits.view(np.uint64)).sum())
        different = len(np.setxor1d(base, other))
        assert bits <= different and (bits - different) % 2 == 0


def test_thousands_of_findings_in_one_text(spark):
    """Findings that fill many chunks, against Python's own patterns."""
    text = " é ".join(f"10.0.{i % 256}.{i // 256}" for i in range(3_000))
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = personal_data.find_personal_data(rows)
    got = {r.doc_id: r for r in found.select("doc_id", "n_ip", "base_spans", personal_data.redacted(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert [(s.start, s.end) for s in got[1].base_spans if s.kind == "ip"] == [m.span() for m in re.finditer(r"[0-9.]+", text)]
    assert got[1].clean == " é ".join(["[IP]"] * 3_000)
    assert (got[2].n_ip, got[2].clean, got[3].n_ip, got[3].clean) == (0, None, 0, "")


def test_carried_texts_are_handed_to_python_once(spark):
    """Long texts make large Arrow batches, which Spark and Python both hold."""
    rows = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    measured = T.add_columns(rows, "text", "n long", lambda: lambda column: [[len(x.as_py() or "") for x in column]])
    assert [tuple(r) for r in measured.orderBy("doc_id").collect()] == [(1, "one two", 7), (2, None, 0)]
    handed = measured._jdf.queryExecution().analyzed().children().head().output()
    assert handed.size() == 2


def test_pipeline_stages_hand_over_few_texts_at_once(spark):
    session = spark.newSession()
    rows = session.range(0, 2500, 1, 1).selectExpr("id AS doc_id", "'some text' AS text")

    def most_at_once(df):
        def sizes(batches):
            yield pa.RecordBatch.from_arrays([pa.array([max(b.num_rows for b in batches)])], names=["n"])
        return df.mapInArrow(sizes, "n long").first().n

    corpus_pipeline.drop_near_duplicates(session, rows, "")
    assert most_at_once(rows) <= 1000
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    limit_arrow_batches(session)
    assert most_at_once(rows) == 70
