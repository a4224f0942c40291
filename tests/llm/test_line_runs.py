"""Short lines inside repeated runs. All texts are made up for the tests."""

from __future__ import annotations

from bazaar.llm.repeated_lines import drop_repeated_lines


def test_short_lines_go_with_a_run_whose_long_line_was_seen_elsewhere(spark):
    common = "a line that many texts share"
    own = [f"line number {i} of its own" for i in range(5)]
    texts = [[common, own[0]], [common, "short", own[1]], [common, "short", own[2]], [own[3], "two words", common], [own[4], "two words", common],
             ["again"] * 8]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.text.split("\n") for r in drop_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: ["short", own[1]], 2: [own[2]], 3: [own[3], "two words"], 4: [own[4]], 5: ["again"] * 5}
