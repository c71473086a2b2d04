"""Splitting text into pre-tokens by a finite-state scan over code point classes, without regular expressions.

The split is that of the byte-level BPE vocabularies this package reads: English contractions, runs
of letters, of digits or of other signs with at most one leading space, and white space. Each
character is a function from the scanner's state before it to the state after it. There are few such
functions, and a table composes any two of them, so the state before every character comes from an
associative scan that numpy runs over many blocks of text at once.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np

LETTER, NUMBER, OTHER, SPACE = range(4)
# A white space character directly before other text: a plain space joins it, any other stands alone.
JOINING_SPACE, LONE_SPACE = 4, 5
# An apostrophe whose one or two following letters make a contraction.
SHORT_CONTRACTION, LONG_CONTRACTION = 6, 7
CLASSES = 8

# States: a token ended before this character; inside letters, numbers, signs, white space; after a
# joining space; one or two letters of a contraction are left.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, JOINING, ONE_LEFT, TWO_LEFT = range(8)

SHORT_LETTERS = "stmd"
LONG_LETTERS = ("re", "ve", "ll")

# White_Space characters of the Unicode standard.
WHITE_SPACE = (
    (0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
    (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
)
# Letters and numbers of Unicode 16, for Python versions whose character database is older.
NEWER_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
    (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E),
    (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0),
    (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED),
    (0x1E5F0, 0x1E5F0),
)
NEWER_NUMBERS = (
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
)

_BLOCK = 256


@functools.cache
def _char_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    for ranges, kind in ((NEWER_LETTERS, LETTER), (NEWER_NUMBERS, NUMBER), (WHITE_SPACE, SPACE)):
        for first, last in ranges:
            table[first:last + 1] = kind
    return table


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of this class, and whether a token starts at it."""
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return CLOSED, False
    if kind in (SHORT_CONTRACTION, LONG_CONTRACTION):
        if state in (IN_OTHER, JOINING):
            return IN_OTHER, False
        return (ONE_LEFT if kind == SHORT_CONTRACTION else TWO_LEFT), True
    if kind == JOINING_SPACE:
        return JOINING, True
    if kind == LONE_SPACE:
        return CLOSED, True
    inside = (IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE)[kind]
    return inside, not (state == inside or (state == JOINING and kind != SPACE))


@functools.cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every function from state to state that some text can have, closed under composition.

    Returns the function of each class (the second half: the same at the start of a text, where the
    state before is CLOSED), `compose[f, g]` (f, then g), the value each function gives CLOSED, and
    whether a class starts a token in a state.
    """
    single = [tuple(_step(s, k)[0] for s in range(8)) for k in range(CLASSES)]
    single += [(f[CLOSED],) * 8 for f in single]
    known = {f: i for i, f in enumerate(dict.fromkeys([tuple(range(8)), *single]))}
    todo = list(known)
    while todo:
        f = todo.pop()
        for g in single:
            h = tuple(g[x] for x in f)
            if h not in known:
                known[h] = len(known)
                todo.append(h)
    order = list(known)
    compose = np.array([[known[tuple(g[x] for x in f)] for g in order] for f in order], np.int64)
    starts = np.array([[_step(s, k)[1] for s in range(8)] for k in range(CLASSES)])
    return (np.array([known[f] for f in single]), compose, np.array([f[CLOSED] for f in order], np.uint8), starts)


def _scan(items: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Inclusive composition of the functions `items` from the first to each one."""
    n = len(items)
    if n <= _BLOCK:
        out, f = np.empty(n, np.int64), 0
        for i, g in enumerate(items.tolist()):
            out[i] = f = int(compose[f, g])
        return out
    blocks = -(-n // _BLOCK)
    padded = np.zeros(blocks * _BLOCK, np.int64)  # function 0 changes nothing
    padded[:n] = items
    columns = np.ascontiguousarray(padded.reshape(blocks, _BLOCK).T)
    for i in range(1, _BLOCK):
        columns[i] = compose[columns[i - 1], columns[i]]
    before = np.concatenate(([0], _scan(columns[-1], compose)[:-1]))
    return compose[before[None, :], columns].T.reshape(-1)[:n]


def _classes(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Class of every character, with what follows it in the same text taken into account."""
    base = _char_classes()[codes]
    kinds = base.copy()
    ends = np.append(first[1:], True)  # the last character of each text
    follows_text = np.append(base[1:] != SPACE, False) & ~ends
    before_text = (base == SPACE) & follows_text
    kinds[before_text] = np.where(codes[before_text] == ord(" "), JOINING_SPACE, LONE_SPACE)
    for i in np.flatnonzero((codes == ord("'")) & ~ends).tolist():
        one = chr(codes[i + 1])
        if one in SHORT_LETTERS:
            kinds[i] = SHORT_CONTRACTION
        elif not ends[i + 1] and one + chr(codes[i + 2]) in LONG_LETTERS:
            kinds[i] = LONG_CONTRACTION
    return kinds


def piece_starts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """Where pre-tokens start in the texts laid end to end.

    Returns that joined text, the start of every pre-token in it, and the start of every text.
    """
    joined = "".join(texts)
    text_starts = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    if not joined:
        return joined, np.empty(0, np.int64), text_starts
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    first = np.zeros(len(codes) + 1, bool)
    first[text_starts] = True
    first = first[:-1]
    kinds = _classes(codes, first)
    of_class, compose, from_closed, starts = _functions()
    after = from_closed[_scan(of_class[kinds + np.uint8(CLASSES) * first], compose)]
    before = np.concatenate(([CLOSED], after[:-1]))
    before[first] = CLOSED
    return joined, np.flatnonzero(starts[kinds, before]), text_starts
