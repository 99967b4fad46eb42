"""Spans of secrets and personal data against plain patterns, and texts that
would be slow if a pattern read them again and again."""

import hashlib
import os
import pickle
import re
import subprocess
import sys
import time

import pytest

from quarry.llm import jobs, packing, personal_data, secret_scan, toxicity


def passes_luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def digits(found):
    return re.sub("[^0-9]", "", found)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m[0])) <= 19 and passes_luhn(digits(m[0]))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m[0])) <= 15),
}
SECRETS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


@pytest.mark.parametrize(
    "job, rules, by_start", [(jobs.document_personal_data, PERSONAL, False), (jobs.document_secrets, SECRETS, True)], ids=["personal", "secret"]
)
@pytest.mark.parametrize("folder", ["odd_tables", "small_tables"])
def test_base_spans_equal_plain_patterns(spark, job, rules, by_start, folder, request):
    tables_dir = request.getfixturevalue(folder)
    found = {r.doc_id: r for r in job(spark, tables_dir).collect()}
    kinds = list(rules)
    for doc in spark.read.parquet(f"{tables_dir}/documents.parquet").collect():
        spans = [(kind, m.start(), m.end()) for kind, (pattern, holds) in rules.items() for m in re.finditer(pattern, doc.text or "") if holds(m)]
        if by_start:
            spans.sort(key=lambda s: (s[1], kinds.index(s[0])))
        row = found[doc.doc_id]
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(s[0] == kind for s in spans) for kind in kinds]
        joined = [":".join(map(str, s)) for s in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert set(joined) <= set(row.spans.split(","))


def test_long_runs_take_linear_time():
    # Made-up texts without any personal data or secrets.
    began = time.process_time()
    assert personal_data.pattern_spans("1" * 1_000_000) == []
    assert secret_scan.scanner(secret_scan.RULES)(["eyJ" * 300_000]) == [[]]
    assert toxicity._MIXED.search("1" * 1_000_000) is None
    assert time.process_time() - began < 5


def test_the_packing_encoder_needs_no_package_on_workers(tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        (tmp_path / "encoder").write_bytes(pickle.dumps(packing._ByValue(packing.BatchEncoder(file.read()))))
    read = "import pickle, sys, pyarrow; e = pickle.load(open('encoder', 'rb')); assert 'quarry' not in sys.modules; print(len(next(e(pyarrow.array(['two words'])))))"
    path = os.pathsep.join(p for p in sys.path if p and not os.path.isdir(os.path.join(p, "quarry")))
    done = subprocess.run([sys.executable, "-c", read], cwd=tmp_path, env=os.environ | {"PYTHONPATH": path}, capture_output=True, text=True)
    assert done.stdout.strip() == "2", done.stderr
