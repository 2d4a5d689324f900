import random
import re
from heapq import heappop, heappush

from depotline.llm import edit_paths
from depotline.llm.edit_paths import cheapest_edits


def slow_edits(text):
    """Shortest path over (turns done, roles so far in short), cheapest first and then in text order."""
    ways = [(0, "", 0, "")]
    while ways:
        cost, edits, done, last = heappop(ways)
        if done == len(text) and last in ("", "a"):
            return cost, edits
        following = "a" if last == "u" else "u"
        if edits[-4:] != "IIII":
            heappush(ways, (cost + 3, edits + "I", done, following))
        if done < len(text):
            symbol = text[done]
            heappush(ways, (cost + 4, edits + "D", done + 1, last))
            if symbol != "x":
                extra = 3 * symbol.isupper()
                heappush(ways, (cost + 3 + extra, edits + "R", done + 1, following))
                if symbol.lower() == following or symbol.lower() == "s" and not last:
                    heappush(ways, (cost + extra, edits + "K", done + 1, symbol.lower()))


def test_edits_match_trying_all_ways(monkeypatch):
    monkeypatch.setattr(edit_paths, "RULE_USES", 3)
    chance = random.Random(4)
    texts = ["", "s", "u", "a", "x", "ua" * 4, "uuuuuu"] + ["".join(chance.choices(edit_paths.SYMBOLS, k=chance.randint(1, 7))) for _ in range(150)]
    assert cheapest_edits(texts) == [slow_edits(text) for text in texts]


def test_long_conversation_shares_its_stretches():
    text = "s" + "uaua" * 50_000 + "uUaxo" * 2_000
    sequences, rules = edit_paths._pair_up([text, "ua"])
    assert len(sequences[0]) < 3_000 and len(rules) < 100
    cost, edits = cheapest_edits([text])[0]
    assert edits.startswith("K" * 200_001) and len(re.sub("I", "", edits)) == len(text) and cost > 0
