import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.fields import NUMBER_PATTERN, all_numbers, is_number, split_fields

ALPHABET = st.sampled_from([",", "a", "1", "0", ".", " ", "\r", "-", "e", "+", "\n", "?", "\t"])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)


def jvm_split(line: str) -> list[str]:
    """Comma split with one trailing CR removed and trailing empties dropped."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_is_number(s: str) -> bool:
    return re.fullmatch(NUMBER_PATTERN, s.strip(" ")) is not None


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_split_matches_jvm_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i INT, line STRING")
    got = {r.i: r.f for r in df.select("i", split_fields("line").alias("f")).collect()}
    assert got == {i: jvm_split(s) for i, s in enumerate(lines)}


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_number_tests_agree(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i INT, line STRING")
    rows = df.select(
        "i",
        is_number(F.col("line")).alias("one"),
        all_numbers(split_fields("line"), 3).alias("three"),
    ).collect()
    for r in rows:
        line = lines[r.i]
        assert r.one == py_is_number(line)
        fields = jvm_split(line)
        assert r.three == (len(fields) == 3 and all(py_is_number(f) for f in fields))


FIELD = st.one_of(
    st.sampled_from(["0", "1", "2", " 3", "4 ", "1.5", ".5", "2.", "-7", "+8", "1e3", "?", "", "NA", "x1", "1\r", "01"]),
    st.integers(min_value=-50, max_value=5000).map(str),
)


def py_traffic(line: str):
    """(reason, label, features) of a capture line."""
    fields = jvm_split(line)
    if len(fields) != 42:
        return "width", None, None
    numeric = [fields[0]] + fields[4:41]
    if not all(py_is_number(f) for f in numeric):
        return "number", None, None
    return None, fields[41], [float(f.strip(" ")) for f in numeric]


def py_cover(line: str):
    """(reason, label, features) of a survey line."""
    fields = jvm_split(line)
    if len(fields) != 55:
        return "width", None, None
    if not all(py_is_number(f) for f in fields):
        return "number", None, None

    def first_one(block):
        for i, f in enumerate(block):
            if float(f.strip(" ")) == 1.0:
                return i
        return -1

    wild, soil = first_one(fields[10:14]), first_one(fields[14:54])
    if wild < 0 or soil < 0:
        return "category", None, None
    cls = float(fields[54].strip(" "))
    if not (cls == int(cls) and 1 <= cls <= 7):
        return "label", None, None
    return None, cls - 1, [float(f.strip(" ")) for f in fields[:10]] + [float(wild), float(soil)]


TRAFFIC_LINES = st.lists(
    st.builds(
        lambda nums, label, tail: ",".join(nums[:1] + ["tcp", "http", "SF"] + nums[1:] + [label]) + tail,
        st.lists(FIELD, min_size=36, max_size=39),
        st.sampled_from(["normal.", "syn_flood.", " normal.", ""]),
        st.sampled_from(["", ",", ",,", "\r", ",\r"]),
    ),
    min_size=1,
    max_size=40,
)
COVER_LINES = st.lists(
    st.builds(
        lambda meas, wild, soil, cls, tail: ",".join(meas + wild + soil + [cls]) + tail,
        st.lists(FIELD, min_size=9, max_size=11),
        st.lists(st.sampled_from(["0", "1", " 1", "1.0", "0"]), min_size=4, max_size=4),
        st.lists(st.sampled_from(["0", "0", "0", "1", "?"]), min_size=40, max_size=40),
        st.sampled_from(["1", "2", "7", "0", "8", "2.0", "2.5", " 3", "NA"]),
        st.sampled_from(["", ",", "\r"]),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=10, deadline=None)
@given(TRAFFIC_LINES)
def test_traffic_classification_matches_rules(spark, lines):
    from quarry.operators import traffic

    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], "capture_file STRING, line_no BIGINT, line STRING")
    got = {r.line_no: (r.reason, r.label, r.features) for r in traffic.classify_lines(df).collect()}
    assert got == {i: py_traffic(s) for i, s in enumerate(lines)}


@settings(max_examples=10, deadline=None)
@given(COVER_LINES)
def test_cover_classification_matches_rules(spark, lines):
    from quarry.operators import cover

    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id BIGINT, line STRING")
    got = {r.line_id: (r.reason, r.label, r.features) for r in cover.classify_lines(df).collect()}
    assert got == {i: py_cover(s) for i, s in enumerate(lines)}


TEXT = st.text(
    alphabet=st.sampled_from(list("abcXYZé ÉßΣσςЖж中文字0123456789-'.!? \n\t[]|") + ["́", "\U0001D400", "İ"]),
    max_size=80,
)


@settings(max_examples=10, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_terms_match_python_statement(spark, texts):
    from quarry.operators import text
    from tests import python_corpus as ref

    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING")
    lexicon = spark.createDataFrame([("abc", "xyz"), ("σας", "εσύ")], "form STRING, lemma STRING")
    stop = spark.createDataFrame([("abc",), ("Xyz",)], "word STRING")
    terms = text.corpus_terms(docs, lexicon, stop, keep_empty=False).where("term IS NOT NULL")
    got = sorted((r.doc_id, r.sentence_idx, r.token_idx, r.term) for r in terms.collect())
    lex = {"abc": "xyz", "σας": "εσύ"}
    expected = sorted((i, si, ti, t) for i, s in enumerate(texts) for si, ti, t in ref.doc_terms(s, lex, {"abc", "Xyz"}))
    assert got == expected
