"""Conversation repair against a search through all edits, on turns made up for the tests."""

import heapq
import random

from logsieve.llm import conversations


def search(turns):
    """(cost, edits) of the cheapest, then alphabetically first, edits that leave s?(ua)+ or nothing."""
    follows, heap, done = {"": "su", "s": "u", "u": "a", "a": "u"}, [(0, "", 0, "")], set()
    while True:
        cost, edits, read, wrote = heapq.heappop(heap)
        if read == len(turns) and wrote in ("", "a"):
            return cost, edits
        if (read, wrote) in done:
            continue
        done.add((read, wrote))
        other = "a" if wrote == "u" else "u"
        heapq.heappush(heap, (cost + 5, edits + "I", read, other))
        if read < len(turns):
            turn, extra = turns[read].lower(), 5 * turns[read].isupper()
            heapq.heappush(heap, (cost + 2, edits + "D", read + 1, wrote))
            if turn != "-":
                heapq.heappush(heap, (cost + 1 + extra, edits + "R", read + 1, other))
                if turn in follows[wrote]:
                    heapq.heappush(heap, (cost + extra, edits + "K", read + 1, turn))


def test_edits_are_the_cheapest_and_first():
    rnd = random.Random(8)
    for n in [*range(9)] * 60 + [300]:
        turns = "".join(rnd.choice("suaxuaSUA-") for _ in range(n))
        assert conversations.cheapest_edits(turns)[:2] == search(turns), turns


def test_faults_edits_and_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Yes."), (1, 4, "assistant", "Well"), (1, 4, "assistant", "Well"), (1, None, "system", "Be kind! \n"),
            (2, 3, "assistant", " \t"), (2, 3, None, None), (3, 0, "user", "What?"), (3, 1, "assistant", "word " * 50_000 + "."), (None, 0, "tool", "a.")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "role AS code", "1 AS turns")
    got = {r.conv_id: r for r in conversations.repair_conversations(df).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 2)      # su, uu, ua, aa: two may not stand
    assert (one.cost, one.edits) == (5, "KKRDD") and [tuple(t) for t in one.repaired] == [
        ("system", "Be kind! \n"), ("user", "Hi."), ("assistant", "Yes.")]
    assert (got[2].blank, got[2].edits, got[2].repaired, got[2].gaps) == (2, "DD", [], 0)
    assert (got[3].cost, got[3].edits, len(got[3].repaired[1].text)) == (0, "KK", 250_001)
    assert (got[None].cost, got[None].edits) == (2, "D")
    assert conversations.repair_conversations(df.limit(0)).collect() == []


def test_inserted_turns_are_empty(spark):
    rows = [(1, i, "user", f"Question {i}?") for i in range(1)] + [(1, 5, "assistant", "So.")] + [(1, 6, "user", "And?")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert conversations.repair_conversations(df).first().edits == "KKD"
    edits = conversations.cheapest_edits("U")
    assert edits == (2, "D", ".")
