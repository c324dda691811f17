"""Fill-in-the-middle outputs against a version that works on single characters."""

import hashlib
import random
import re

from reachlab.llm.fill_in_middle import fill_in_middle, restored

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def plain_version(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_a_character_version_and_rebuild_the_text(spark):
    r = random.Random(13)
    texts = [None, "", "a", "é", "abcdefgh", "abcdefghi", "zA@[`{", "x<P>y", "<", "<S", "\x00\x7f", "𝒳" * 5, "a" * 100_000]
    texts += ["".join(r.choices("abzAZ@[`{ .é€𝒳<>PSM\n", k=r.randrange(60))) for _ in range(400)]
    rows = [(k, t, "mine") for k, t in enumerate(texts)] + [(None, "no id here", "mine"), (3, "é", "mine"), (3, "é", "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    got = fill_in_middle(docs).withColumn("again", restored("output", "form")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row)[2:7] == plain_version(row.doc_id, row.text)
        assert row.again == (row.text or "")
    assert {row.form for row in got} == {"plain", "psm", "spm"}


def test_empty_table_has_all_columns(spark):
    docs = spark.createDataFrame([], "text string, doc_id long, lang string")
    got = fill_in_middle(docs)
    assert got.columns == ["text", "doc_id", "lang", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert got.count() == 0
