"""Repaired conversations on small chats made up here."""

from weftgraph.llm.conversations import digests, repair

SCHEMA = "conv_id long, turn long, role string, text string, start string, kind int"


def _repaired(spark, chats):
    rows = [(key, at, role, text, "s", 1) for key, turns in chats.items() for at, (role, text) in enumerate(turns)]
    report, turns = repair(spark.createDataFrame(rows, SCHEMA).repartition(3))
    keys = {r["start"]: r["conv_id"] for r in report.collect()}
    written = {key: [] for key in keys.values()}
    for r in sorted(turns.collect()):
        written[keys[r["start"]]].append((r["role"], r["text"]))
    assert {keys[r["start"]] for r in digests(turns).collect()} == {key for key, found in written.items() if found}
    return {r["conv_id"]: (r["cost"], r["audit"], written[r["conv_id"]]) for r in report.collect()}


def test_cheapest_repairs(spark):
    ask, answer, more = ("user", "Why?"), ("assistant", "Because."), ("user", "And how?")
    found = _repaired(spark, {
        1: [("system", "Be brief."), ask, answer],
        2: [ask, more, answer],
        3: [answer, ask],
        4: [ask, ("assistant", "Cut of"), ask, answer],
        None: [(None, None), ("tool", "42.")],
        6: [(role, f"{text} {i}.") for i in range(200) for role, text in (ask, answer)],
    })
    assert found[1] == (0, "KKK", [("system", "Be brief."), ask, answer])
    assert found[2] == (2, "KIKK", [ask, ("assistant", ""), more, answer])
    assert found[3] == (4, "IKKI", [("user", ""), answer, ask, ("assistant", "")])
    assert found[4] == (6, "KDDK", [ask, answer])
    assert found[None] == (6, "DD", [])
    assert found[6][:2] == (0, "K" * 400)


def test_no_turns(spark):
    assert _repaired(spark, {}) == {}
