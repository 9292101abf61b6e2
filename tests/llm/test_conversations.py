"""Conversation repair against a search through all edits, on made-up turns."""

import hashlib
import random
import re
from functools import cache

from tallystream.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")


def least_edits(turns):
    """(cost, audit) by trying every edit at every point; turns are (initial, must go, truncated)."""

    @cache
    def best(i, before, inserted):
        found = []
        if i == len(turns) and before in ("", "a"):
            found.append((0, ""))
        makes = "a" if before == "u" else "u"

        def follow(cost, edit, *state):
            rest = best(*state)
            if rest:
                found.append((cost + rest[0], edit + rest[1]))

        if inserted < 4:
            follow(3, "I", i, makes, inserted + 1)
        if i < len(turns):
            role, gone, cut = turns[i]
            follow(4, "D", i + 1, before, 0)
            if not gone:
                follow(3 + 3 * cut, "R", i + 1, makes, 0)
                if role == makes or (role == "s" and before == ""):
                    follow(3 * cut, "K", i + 1, role, 0)
        return min(found, default=None)

    return best(0, "", 0)


def test_cheapest_edits_equal_a_full_search():
    r = random.Random(4)
    for _ in range(3000):
        turns = tuple((r.choice("suax"), r.random() < 0.2, r.random() < 0.2) for _ in range(r.randrange(9)))
        codes = bytes(8 if gone else {"s": 1, "u": 2, "a": 3, "x": 0}[role] + 4 * cut for role, gone, cut in turns)
        assert conversations.cheapest_edits(codes) == least_edits(turns)


def reference(rows):
    """Audit row and mended text of one conversation, plainly."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    counts, seen, turns = [0, 0, 0], set(), []
    for _, role, text in rows:
        shown = text.strip(" \t\n\x0b\f\r")
        fault = 0 if not shown else 1 if (role, text) in seen else 2 if shown[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        turns.append((role[:1] if role[:1] in ("s", "u", "a") else "x", fault in (0, 1), fault == 2))
    known = {t for t, _, _ in rows if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    cost, audit = least_edits(tuple(turns))
    lines, initials, waiting = [], "", iter(rows)
    for edit in audit:
        made = "assistant" if initials[-1:] == "u" else "user"
        _, role, text = ("", "", "") if edit == "I" else next(waiting)
        if edit != "D":
            lines.append(f"{role if edit == 'K' else made}:{text}")
            initials += lines[-1][0]
    assert SOUND.fullmatch(initials)
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_audits_and_mended_texts(spark):
    # Turns made up for this test, some of them damaged on purpose.
    r, chats = random.Random(8), {}
    texts = ["Hello there.", "Well!", "And then", "", " \n", None, "What now?", "It goes on. \n", "é你好."]
    for conv in [*range(150), None]:
        chats[conv] = [(r.choice([None, *range(6)]), r.choice(["user", "assistant", "system", "user", "assistant", None, "", "tool"]), r.choice(texts)) for _ in range(r.randint(1, 9))]
    chats[500] = [(i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(3000)]
    rows = [(conv, *row, "extra") for conv, own in chats.items() for row in own]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    got = {x[0]: tuple(x[1:]) for x in conversations.audits_and_digests(frame).collect()}
    long = got.pop(500)
    assert long[:6] == (0, 0, 0, 0, 0, 6) and len(long[6]) == 3001 + long[6].count("I") - 1
    chats.pop(500)
    assert got == {conv: reference(own) for conv, own in chats.items()}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.audits_and_digests(empty).count() == 0
