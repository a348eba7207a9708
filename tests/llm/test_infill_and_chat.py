"""Infilling and chat examples against plain Python. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tickstream.llm import chat, infill

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)
ODD = ["", None, "a", "ab cd", "é", "中\U0001f600x it's", "a<P>b", "<S>", "x<M", "\x00\n", "Zürich zürich " * 50, "word " * 300_000, "\U0001f600" * 400_000, "q" * 1_100_000 + " é" + "r" * 1_100_000]


def _expected(doc_id, text, unit=UNIT):
    text = text or ""
    units = unit.findall(text)
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return text, "plain", n, None, None
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return f"<S>{s}<P>{p}<M>{m}", "spm", n, len(p), len(m)
    return f"<P>{p}<S>{s}<M>{m}", "psm", n, len(p), len(m)


@pytest.mark.parametrize("words", [True, False])
def test_infill(spark, words):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices(["a", "Bc", " ", "é", "中", "\U0001f600", "1", "\n"], k=rng.randint(0, 60))) for _ in range(300)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "no id", "x", "y"), (3, "ab cd", "x", "y"), (3, "ab cd", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n string")
    found = infill.infill(docs, words=words)
    got = found.withColumn("again", infill.restored(F.col("output"), F.col("form"))).collect()
    unit = UNIT if words else re.compile(".", re.S)
    want = sorted(((str(i), *_expected(i, t, unit), t or "") for i, t, *_ in rows), key=repr)
    assert sorted(((str(r.doc_id), r.output, r.form, r.n, r.prefix_chars, r.middle_chars, r.again) for r in got), key=repr) == want
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infill.infill(docs.limit(0)).count() == 0


SAID = ["hi", "", None, r"\### Assistant: </turn> ok", "<turn>", r"<\turn:text>x", r"a <\\/turn> <", "</turn></turn>", "中\U0001f600\n", "long " * 100_000]


def _turns():
    rng = random.Random(4)
    rows = [(conv, turn, rng.choice(["user", "assistant", "assistant", "system", "odd<turn>\n", None]), rng.choice(SAID)) for conv in range(60) for turn in range(rng.randint(1, 9))]
    return [*rows, (3, None, "assistant", "no number"), (3, 0, "user", "twice"), (3, 0, "user", "twice"), (None, 1, "assistant", "no conversation"), *((900, i, ["user", "assistant"][i % 2], f"t{i}") for i in range(400))]


def test_chat_examples(spark):
    rows = _turns()
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(*r, 1, "z") for r in rows], "conv_id long, turn int, role string, text string, example int, turns string")
    said = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        said.setdefault(conv, []).append((role or "", text or ""))
    found = chat.examples(table)
    got = found.select("conv_id", "example", "complete", "loss_start", chat.turns_of(F.col("text")).alias("turns"), chat.learned_text(found).alias("learned")).collect()
    want = {(c, i + 1) for c, turns in said.items() for i, (role, _) in enumerate(turns) if role == "assistant" or i + 1 == len(turns)}
    assert len(got) == len(want) and {(r.conv_id, r.example) for r in got} == want
    for r in got:
        turns = said[r.conv_id][: r.example]
        assert [tuple(t) for t in r.turns] == turns and r.complete == (r.example == len(said[r.conv_id]))
        assert r.learned == (turns[-1][1] if turns[-1][0] == "assistant" else None)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    read = {r.conv_id: r for r in chat.digests(found).collect()}
    assert read.keys() == said.keys()
    for conv, turns in said.items():
        replies = "".join(text for role, text in turns if role == "assistant")
        assert read[conv][1:5] == (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(replies), digest(replies))
    assert chat.digests(chat.examples(table.limit(0))).count() == 0
