"""How many guesses a password needs: the cheapest split into patterns an attacker tries.

A dynamic program over the characters finds the minimum-cost segmentation of a value into
common words, dates, repeats, keyboard walks and brute-force characters. Costs are powers of
ten, so costs of segments add up.
"""

from __future__ import annotations

import re
from math import log10

#: Common passwords and words in them, most frequent first; a word's rank is its guess count.
COMMON_WORDS = """
password admin welcome letmein monkey dragon master login sunshine princess football baseball
shadow superman batman michael jordan hunter soccer hockey killer george andrew charlie thomas
robert daniel jessica jennifer ashley amanda nicole hannah summer winter spring autumn monday
friday january february march april august october november december secret token access server
system oracle mysql postgres redis mongo root user guest default changeme change temp test testing
example sample demo dummy placeholder none null true false your here insert value string key api
hello world love flower cookie cheese pepper ginger silver golden purple orange yellow computer
internet google apple samsung amazon windows linux office company london paris berlin madrid
money family friend happy lucky magic music guitar starwars pokemon matrix mustang ferrari
iloveyou trustno private public prod production staging development backup database service
""".split()

#: Keyboard rows, each shifted half a key to the right of the one above.
KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
LEET = str.maketrans("@4310$5789", "aaeiosstbg")
#: A new segment costs the choice of its pattern.
SEGMENT = 0.5
#: Longest repeated unit that is looked for.
MAX_UNIT = 12

DATE = re.compile(r"(?=((?:19|20)\d\d[-/.]?[01]\d[-/.]?[0-3]\d|[0-3]?\d[-/.]?[01]?\d[-/.]?(?:19|20)\d\d))")
YEAR = re.compile(r"(?=((?:19|20)\d\d))")


#: Row and column of each key.
KEYS = {key: (r, i) for r, row in enumerate(KEYBOARD) for i, key in enumerate(row)}
#: Steps between touching keys.
STEPS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}


def _step(a: str, b: str) -> tuple[int, int] | None:
    """The step from key ``a`` to ``b``, or None when they don't touch."""
    if a in KEYS and b in KEYS:
        step = (KEYS[b][0] - KEYS[a][0], KEYS[b][1] - KEYS[a][1])
        return step if step in STEPS else None
    return None


def _char_cost(c: str) -> float:
    """Guesses for one character by brute force: the size of its class."""
    if c.isdigit():
        return 1.0
    if c.isalpha():
        return log10(26)
    return log10(33)


def guess_cost(value: str, ranks: dict[str, int], longest: int) -> float:
    """Logarithm (base 10) of the guesses that the cheapest segmentation of ``value`` needs."""
    return guess_costs(value, ranks, longest)[-1]


def guess_costs(value: str, ranks: dict[str, int], longest: int) -> list[float]:
    """What ``guess_cost`` gives for the first 0, 1, 2, ... characters of ``value``, up to all.

    ``ranks`` gives each known word its rank, ``longest`` is their greatest length. Time and
    memory grow with the length of ``value``. An empty value costs nothing.
    """
    lower = value.lower()
    if len(lower) != len(value):  # a few letters change length
        lower = value
    plain = lower.translate(LEET)
    n = len(value)
    dates: dict[int, list[tuple[int, float]]] = {}
    for pattern, cost in ((DATE, log10(366 * 100)), (YEAR, 2.0)):
        for m in pattern.finditer(value):
            dates.setdefault(m.end(1), []).append((m.start(1), cost))
    best = [0.0] * (n + 1)  # cheapest cost of the first i characters
    brute = [False] * (n + 1)  # whether it ends in a brute-force span, which then just grows
    same = [0] * (MAX_UNIT + 1)  # how many last characters equal those one unit earlier
    walk_start, turns, last_step = 0, 0, None
    for i in range(1, n + 1):
        c = lower[i - 1]
        cost, ends_brute = best[i - 1] + _char_cost(c) + (0 if brute[i - 1] else SEGMENT), True
        for start, price in dates.get(i, ()):
            if best[start] + SEGMENT + price < cost:
                cost, ends_brute = best[start] + SEGMENT + price, False
        for size in range(3, min(longest, i) + 1):
            start = i - size
            rank = ranks.get(lower[start:i])
            leet = 0.0
            if rank is None:
                rank, leet = ranks.get(plain[start:i]), 1.0
            if rank is not None:
                capitals = 0.0 if value[start:i].islower() or leet else 0.3
                if best[start] + SEGMENT + log10(rank) + leet + capitals < cost:
                    cost, ends_brute = best[start] + SEGMENT + log10(rank) + leet + capitals, False
        for unit in range(1, min(MAX_UNIT, i - 1) + 1):
            same[unit] = same[unit] + 1 if value[i - 1] == value[i - 1 - unit] else 0
            copied = same[unit] - same[unit] % unit
            if copied and best[i - copied] + SEGMENT + log10(copied // unit + 1) < cost:
                cost, ends_brute = best[i - copied] + SEGMENT + log10(copied // unit + 1), False
        step = _step(lower[i - 2], c) if i > 1 else None
        if step:
            turns += step != last_step
        else:
            walk_start, turns = i - 1, 0
        last_step = step
        length = i - walk_start
        if length >= 3:
            price = SEGMENT + log10(47 * length) + turns * log10(len(STEPS))
            if best[walk_start] + price < cost:
                cost, ends_brute = best[walk_start] + price, False
        best[i], brute[i] = cost, ends_brute
    return best
