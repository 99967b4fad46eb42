"""Small cases with odd rows for every training-data operator, each compared
with a brute-force version, an exact round trip or held-out accuracy."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import chat, decontamination, embeddings, near_duplicates, packing, personal_data, secret_scan, sharding, toxicity, urls

DOCS = "doc_id long, text string, shard string, node string"  # the last two clash with names used inside
LONG = " ".join(f"word{i % 997}" for i in range(30_000))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: null, empty, blank, one word, very long, repeated rows and near copies."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(5000)}" for _ in range(80)]
    texts = [None, "", "  \n ", "one", "One", LONG, LONG]
    texts += [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 80, 8)]
    texts += [" ".join(base[:40]), " ".join(base[40:])]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_are_near_equal_gapless_and_complete(spark, docs, no_docs):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.repeat(F.lit("ab"), F.pmod(F.hash("id"), F.lit(50)))).otherwise("copy").alias("text"))
    rows = sharding.shard_by_bytes(many, shards=7).collect()
    by_shard = [[r for r in rows if r.shard == s] for s in range(7)]
    sizes = [sum(16 + len(r.text) for r in part) for part in by_shard]
    assert len(rows) == 3000 and max(sizes) - min(sizes) <= 0.03 * sum(sizes) / 7
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by_shard)
    finer = sharding.shard_by_bytes(many, shards=7, part_bytes=max(1, sum(sizes) // 200)).collect()
    slots = [sorted(r.slot for r in finer if r.shard == s) for s in range(7)]
    assert len(finer) == len(rows) and all(found == list(range(len(found))) for found in slots)
    odd = sharding.shard_by_bytes(docs, shards=3)
    assert odd.count() == docs.count() and set(odd.columns) == {*docs.columns, "slot"}
    assert sharding.shard_by_bytes(no_docs).count() == 0


def test_formatted_chats_read_back(spark):
    # Made-up turns, some with control strings.
    turns = [
        (1, 0, "user", "<|start|> \\<|end|> [INST] <\\s> </s>"), (1, 1, "user", ""), (1, 2, "assistant", "a<|next|>b<"),
        (1, 3, "assistant", "|>"), (2, None, None, None), (2, 0, "odd\nrole<|says|>", "x"), (2, 0, "odd\nrole<|says|>", "x"),
    ]
    out = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = {r.conv_id: r for r in out.select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss")).collect()}
    for conv in (1, 2):
        assert [tuple(t) for t in read[conv].turns] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert read[1].loss == "a<|next|>b<|>" and read[1].formatted.count("<|start|>") == 2
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_url_rules_and_classifier(spark):
    # Made-up URLs.
    good, bad = [f"http://garden{i}.example.org/en/{i}" for i in range(20)], [f"http://casino{i}.example.org/win/{i}" for i in range(20)]
    model = urls.fit_url_classifier(spark.createDataFrame([(u, 0) for u in good] + [(u, 1) for u in bad] + [("x", None)], "url string, unwanted int"))
    asked = [None, "no scheme", "HTTP://A.Example.NET/de/1?x", "http://xexample.net/de/1", "http://casino99.example.org/win/7", "http://garden77.example.org/en/3"]
    pages = spark.createDataFrame(list(enumerate(asked)), "page_id int, url string")
    rules = [urls.Rule("net/", "allow"), urls.Rule("example.net/de/", "block")]
    found = {r.page_id: r for r in urls.judge_urls(pages, rules, model).collect()}
    assert (found[0].host, found[1].path, found[2].host, found[2].path) == ("", "", "a.example.net", "/de/1")
    assert (found[2].rule, found[2].verdict, found[3].rule) == ("example.net/de/", "block", "net/")
    assert (found[4].verdict, found[5].verdict, found[4].rule) == ("block", "allow", None)


def test_disguised_words_are_restored_and_scored(spark, no_docs):
    clean = "the garden is quiet and the river runs past old houses"
    rows = [(i, f"{clean} {'you idiot loser' if i % 4 == 0 else 'in spring'} {i}") for i in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(texts, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(999, None)], "doc_id long, toxic int"))
    restore = toxicity.restorer(model.characters)
    assert {restore(w) for w in ("1d10t", "i.d.i.o.t", "i d i o t", "idiiiot", "!d!ot")} == {"idiot"}
    asked = [None, "", clean, f"{clean} 1d10t l0ser", f"{clean} i d i o t and l o s e r"]
    asked += [" ".join((clean * 3 + "you idiot loser").replace(" ", "")), f"{clean} y o u i d i o t l o s e r"]
    asked += [f"{clean} 1 d 1 0 t and l 0 s e r", f"{clean} idiiot and losser"]
    scores = [r.toxicity for r in toxicity.score_toxicity(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).orderBy("doc_id").collect()]
    assert max(scores[:3]) < 0.3 <= min(scores[3:])
    assert toxicity.score_toxicity(no_docs, toxicity.fit_toxicity(no_docs, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0


def test_long_clean_texts_are_not_toxic(spark):
    # Made-up texts: a seventh of them toxic, all full of rare words.
    draw = random.Random(11)
    rare = ["".join(draw.choice("aeiou" if i % 2 else "bdlmnrst") for i in range(8)) for _ in range(6_000)]
    insults = ["idiot", "loser", "moron", "stupid", "scum", "trash"]

    def clean(size):
        return " ".join(draw.choices(rare, k=size))

    rows = [(i, f"{clean(60)} {draw.choice(insults) if i % 7 == 0 else 'garden'}", int(i % 7 == 0)) for i in range(900)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(texts.drop("toxic"), texts.drop("text"))
    asked = [clean(size) for size in (60, 3_000, 40_000)] + [f"{clean(size)} idiot loser" for size in (60, 300)]
    scores = [r.toxicity for r in toxicity.score_toxicity(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).orderBy("doc_id").collect()]
    assert max(scores[:3]) < 0.3 <= min(scores[3:]), scores


def test_packed_tokens_are_those_of_the_tokenizer(docs, no_docs):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    limits = packing.Limits(tokens=512, segments=4, loss_tokens=300)
    extra = docs.sparkSession.createDataFrame([(90, "Don't 3.14 ÀÉ, İΣ. x\x1fy  z!? áb -- <|endoftext|>")], "doc_id long, text string")
    packed = packing.pack_documents(docs.select("doc_id", "text").unionByName(extra), tokenizer_json, limits).toPandas()
    sequences = packed.groupby("sequence_id")
    assert (sequences["length"].sum() <= 512).all() and (sequences.size() <= 4).all() and (sequences["loss_tokens"].sum() <= 300).all()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for row in [*docs.dropDuplicates(["doc_id"]).collect(), *extra.collect()]:
        pieces = packed[packed.doc_id == row.doc_id].drop_duplicates("start").sort_values("start")
        if row.doc_id != 5:  # a repeated row may be cut in two ways
            ids = np.frombuffer(b"".join(pieces.token_bytes), dtype="<u4").tolist()
            assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
    assert packing.pack_documents(no_docs, tokenizer_json).count() == 0


def test_secrets_found_and_replaced(spark, docs):
    # Made-up credentials.
    text = "é Password: 'abcdefgh12' token=short AKIAABCDEFGHIJKL " + "0f" * 20
    found = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    spans = found.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("s")).orderBy("doc_id").collect()
    assert [(s.kind, text[s.start : s.end]) for s in spans[0].s] == [("assign", "Password: 'abcdefgh12"), ("access", "AKIAABCDEFGHIJKL"), ("hex", "0f" * 20)]
    assert spans[1].s == spans[2].s == []
    assert secret_scan.with_secrets_redacted(found).orderBy("doc_id").first().text == "é <assign>' token=short <access> <hex>"
    assert secret_scan.with_secrets_redacted(docs).count() == docs.count()
    assert secret_scan.trigram_query(r"[0-9a-f]{32,}") == []


def test_benchmark_items_in_documents(spark, docs, no_docs):
    words = LONG.split()
    items = [(1, " ".join(words[500:540]).upper()), (2, "never seen words in any text here"), (3, None), (4, "one"), (5, " ".join(words[500:530] + [f"x{i}" for i in range(30)]))]
    found = decontamination.contained_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(5, 1), (6, 1), (3, 4), (4, 4)}
    assert decontamination.contained_items(no_docs, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert decontamination.contained_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_near_duplicates_match_brute_force(docs, no_docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = near_duplicates.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if group[i] == i) and kept.columns == docs.columns
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0


def test_embedding_links_match_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8)) * 5
    x = np.concatenate([centres[i % 6] + draw.normal(size=(1, 8)) * draw.choice([0.3, 1.5]) for i in range(240)])
    x[7] = x[1]
    bad = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + bad, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    reach = np.arange(len(x))
    for _ in x:
        reach = np.array([reach[row].min() for row in linked])
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.embedding_classes(vectors).collect()}
    assert {i: found[i] for i in range(len(x))} == {i: (int(linked[i].sum()) - 1, int(reach[i])) for i in range(len(x))}
    assert all(found[i] == (0, i) for i, _ in bad)
    root, leaves = embeddings.build_cover_tree(unit, most_leaves=64)
    assert len(leaves) > 1 and embeddings.embedding_classes(vectors.limit(0)).count() == 0


def test_embedding_blocks_are_compared_where_they_lie(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    plans = []
    stage = embeddings.stage

    def noted(df, name):
        plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
        return stage(df, name)

    monkeypatch.setattr(embeddings, "stage", noted)
    x = np.random.default_rng(3).normal(size=(400, 3))
    x[350:] = x[:50] * 1e-170  # equal directions, squares out of range
    unit = embeddings.unit_vectors(x)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embeddings.embedding_classes(vectors).collect()}
    assert found == dict(enumerate(((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()))
    # Comparing all blocks with all must not shuffle a copy of each for every other.
    assert "Exchange hashpartitioning" not in dict(plans)["links"]


def test_personal_data_by_pattern_and_tagger(spark):
    # Made-up contacts and card numbers.
    texts = [f"write to a.b{i}@mail.example.com or +1 (702) 555-0{i:03d} from 10.0.{i}.7 now" for i in range(150)]
    spans = [personal_data.pattern_spans(t) for t in texts]
    assert [k for k, _, _ in spans[0]] == ["email", "ip", "phone"]
    assert personal_data.pattern_spans("4111 1111 1111 1111 and 4111 1111 1111 1112, 300.1.1.1") == [("card", 0, 19)]
    x, tags = (np.array(part).T for part in zip(*[w for t, s in zip(texts[:100], spans) for w in personal_data.labelled_windows(t, s)]))
    tagger = personal_data.Tagger().train(x, tags, rounds=150)
    held_out = personal_data.tagged_spans(texts[100:], tagger)
    right = sum(len({s[1:] for s in found} & {s[1:] for s in known}) for found, known in zip(held_out, spans[100:]))
    assert right >= 0.8 * sum(map(len, spans[100:]))
    asked = spark.createDataFrame([(1, texts[0]), (2, None), (3, ""), (4, "x@" + "a" * 50_000)], "doc_id long, text string")
    rows = asked.select("doc_id", personal_data.personal_spans(F.col("text"), tagger).alias("s")).orderBy("doc_id").collect()
    assert {tuple(s) for s in rows[0].s} >= set(spans[0]) and rows[1].s == rows[2].s == []


def test_texts_reach_the_encoder_whole_and_in_bounded_batches(spark):
    # Made-up texts, longer than a piece, with letters of several bytes.
    texts = ["", None, "é" * 3000, "a" * 1024, "word € " * 20_000, "b" * 1025]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string").coalesce(1)
    read = docs.select("doc", F.lit("ü").cast("binary").alias("prompt"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = read.select("doc", F.inline(F.concat(packing._cut("prompt"), packing._cut("text")))).toArrow()
    assert max(len(piece) for piece in rows["piece"].to_pylist()) <= 1024
    for size in (1, 7, 10_000):
        found = [(ids.to_pylist(), both.to_pylist()) for ids, both in packing.whole_texts(iter(rows.combine_chunks().to_batches(max_chunksize=size)))]
        assert [i for ids, _ in found for i in ids] == list(range(len(texts)))
        assert [t for _, both in found for t in both] == [t for text in texts for t in ("ü", text or "")]
