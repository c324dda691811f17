import random

from reachlab.llm.line_dedup import dedup_lines

SCHEMA = "doc_id long, text string, line string, start int"


def expected(texts, least):
    """Line by line: delete each run of at least `least` words that starts at an earlier place too."""
    places, gone = {}, set()
    for doc, text in enumerate(texts):
        lines = [(i, line.strip(" \t\r")) for i, line in enumerate(text.split("\n")) if line.strip(" \t\r")]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[a:b])
                if sum(len(line.split(" ")) for line in run) >= least and places.setdefault(run, (doc, a)) != (doc, a):
                    gone |= {(doc, i) for i in range(lines[a][0], lines[b - 1][0] + 1)}
    return ["\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in enumerate(texts)]


def test_equals_line_by_line_search(spark):
    r = random.Random(5)
    lines = ["a b c", "d e", "f", "g h i j k l m", "", "  n o ", "p q r s"]
    texts = ["\n".join(r.choices(lines, k=r.randint(1, 14))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = [row["text"] for row in dedup_lines(docs, 6).orderBy("doc_id").collect()]
    assert got == expected(texts, 6)


def test_short_line_goes_with_the_run_that_another_place_had(spark):
    passage = "one two three four five six seven eight nine ten"
    texts = [f"{passage}\nfirst end", f"{passage}\nsecond end", f"start\n{passage}\nsecond end\nown end", "second end\nown end"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = [row["text"] for row in dedup_lines(docs).orderBy("doc_id").collect()]
    assert got == [texts[0], "second end", "start\nown end", texts[3]] == expected(texts, 10)


def test_odd_rows(spark):
    long_line = "one two three four five six seven eight nine ten"
    rows = [(1, long_line), (2, f"{long_line}\nown words"), (3, None), (4, ""), (None, long_line), (2, f"{long_line}\nown words"), (5, "\n\n")]
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in rows], SCHEMA)
    got = dedup_lines(docs)
    assert got.columns == docs.columns
    texts = sorted(((r["doc_id"] or 0, r["text"]) for r in got.collect()), key=str)
    # The row without an id comes first, so its line stays; equal rows are one document.
    assert texts == sorted([(0, long_line), (1, ""), (2, "own words"), (2, "own words"), (3, None), (4, ""), (5, "\n\n")], key=str)
    assert dedup_lines(docs.limit(0)).count() == 0


def test_no_python_in_the_plan(spark):
    plan = dedup_lines(spark.createDataFrame([(1, "a", "b", 1)], SCHEMA))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
