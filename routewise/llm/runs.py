"""Periodic runs in texts: stretches of words that repeat with a fixed period.

A run of period q is a stretch of at least two periods (and ``MIN_WORDS`` words) in which words
q apart are equal, and that no neighbouring word extends.  Short periods are compared directly.
Longer ones come from string synchronising sets, one per scale t = 4, 8, 16, ...:

1. A place belongs to the set if the least hash of t words within the next t places lies at
   the first or the last of them.  Equal surroundings make equal choices, so a run has
   chosen places one period apart, with the same 2t words after them.
2. Places with the same 2t words, from 3t to 6t apart, propose their distance as a period.
   Each proposal is extended to both sides as far as the words agree.
3. Stretches with a period of at most t/3 would fill the set with equal places.  They are
   runs of an earlier scale, and are left out of it.  Where two such runs of one period meet,
   longer periods are proposed from their meeting point.

Texts are searched together, many at a time, with a mark of its own behind each text, which no
run can cross.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.llm.text import batch_function

MIN_WORDS = 12
# Shorter periods than 3 * FIRST_SCALE are compared directly.
FIRST_SCALE = 4
# Characters searched together, about; a longer text is searched alone.
BATCH_CHARS = 1_000_000

WORD_ENDS = "\t\n\x0b\f\r "
FIELDS = {"starts": "array<long>", "lengths": "array<long>", "periods": "array<long>", "collapsed": "string"}

# Two primes below 2**31, so that products fit into 64 bits, and a base for each.
PRIMES = ((2_147_483_647, 911_382_323), (2_147_483_629, 972_663_749))

_TO_SPACE = str.maketrans(dict.fromkeys(WORD_ENDS, " "))


def words_of(text: str) -> list[str]:
    """Runs of anything but ASCII white space."""
    return [w for w in text.translate(_TO_SPACE).split(" ") if w]


class Agreement:
    """How far the words at two places agree, to the right and to the left, by hashes of whole stretches."""

    def __init__(self, words: np.ndarray):
        self.words, self.size = words, len(words)

    @cached_property
    def tables(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Per prime: powers of its base, and hashes of all words before each place."""
        tables = []
        for prime, base in PRIMES:
            power = np.ones(1, np.int64)
            step = base
            while len(power) <= self.size:
                power = np.concatenate((power, power * step % prime))
                step = step * step % prime
            power = power[: self.size + 1]
            terms = (self.words + 1) % prime * power[:-1] % prime
            total = np.zeros(self.size + 1, np.int64)
            # Sums of 2**31 terms still fit into 64 bits.
            np.cumsum(terms, out=total[1:])
            tables.append((prime, power, total % prime))
        return tables

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` equal those from ``b`` > ``a``."""
        same = np.ones(len(a), bool)
        for prime, power, total in self.tables:
            left = (total[a + length] - total[a]) % prime * power[b - a] % prime
            same &= left == (total[b + length] - total[b]) % prime
        return same

    def _longest(self, most: np.ndarray, equal) -> np.ndarray:
        low, high = np.zeros(len(most), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = equal(middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def stretches(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch around each place in which words ``period`` apart are equal."""
        later = at + period
        right = self._longest(self.size - later, lambda n: self.equal(at, later, n))
        left = self._longest(at, lambda n: self.equal(at - n, later - n, n))
        return at - left, later + right


def _direct(words: np.ndarray, period: int) -> np.ndarray:
    """Runs of one period (start, end, period) by comparing all words with those one period on."""
    same = np.zeros(max(0, len(words) - period) + 2, np.int8)
    same[1:-1] = words[period:] == words[: len(words) - period]
    edges = np.diff(same)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + period
    long_enough = ends - starts >= max(MIN_WORDS, 2 * period)
    starts, ends = starts[long_enough], ends[long_enough]
    return np.stack((starts, ends, np.full(len(starts), period)), axis=1)


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Runs by start, each stretch once with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values; ``width`` is a power of two plus one."""
    step = 1
    while 2 * step < width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:-1], values[1:])


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def _synchronised(short: np.ndarray, long: np.ndarray, runs: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of place and distance that the synchronising set of a scale proposes.

    ``short`` and ``long`` are hashes of ``scale`` and of twice as many words from each place.
    """
    if not len(long):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    dense = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    ignored = np.iinfo(np.uint64).max
    value = np.where(_covered(len(short), dense[:, 0], np.minimum(dense[:, 1] - scale + 1, len(short))), ignored, short)
    least = _least(value, scale + 1)
    chosen = (least < ignored) & ((value[: len(least)] == least) | (value[scale:] == least))
    places = np.flatnonzero(chosen[: len(long)])
    order = np.lexsort((places, long[places]))
    places, context = places[order], long[places[order]]
    found, step = [], 1
    while step < len(places):
        gap = places[step:] - places[:-step]
        near = (context[step:] == context[:-step]) & (gap < 6 * scale)
        if not near.any():
            break
        fits = near & (gap >= 3 * scale)
        found.append((places[:-step][fits], gap[fits]))
        step += 1
    at, gap = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (zip(*found) if found else ([], [])))
    return at, gap


def _meeting(agreement: Agreement, runs: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances that fit where two runs of one short period meet."""
    dense = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= 3 * scale)]
    dense = dense[np.lexsort((dense[:, 0], dense[:, 2]))]
    at, gap = [], []
    for (start, end, period), (second, last, other) in zip(dense[:-1].tolist(), dense[1:].tolist()):
        if other != period or second > end:
            continue
        # Where in the first run its words stand as they do at the second one's start.
        turns = np.arange(start, start + period)
        same = np.flatnonzero(agreement.equal(turns, np.full(period, second), np.full(period, period)))
        if not len(same):
            continue
        shift = second - start - int(same[0])
        most = min(end - start, last - second, 6 * scale - 1)
        least = shift % period
        distances = np.arange(least + -(-(3 * scale - least) // period) * period, most + 1, period)
        at.append(np.maximum(start, second - distances))
        gap.append(distances)
    return (np.concatenate(at), np.concatenate(gap)) if at else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs (start, end, period) of an array of word numbers, by start and period.

    ``longest`` says how long a run can be at most, if that is known.
    """
    longest = len(words) if longest is None else longest
    runs = np.concatenate([_direct(words, q) for q in range(1, min(3 * FIRST_SCALE, longest // 2 + 1))] or [np.zeros((0, 3), np.int64)])
    runs = _distinct(runs)
    scale = 1
    hashes = _mixed(words.astype(np.uint64), np.uint64(1))
    agreement = Agreement(words)
    while 6 * scale <= longest:
        longer = _mixed(hashes[:-scale], hashes[scale:])
        if scale >= FIRST_SCALE:
            proposed = [_synchronised(hashes, longer, runs, scale), _meeting(agreement, runs, scale)]
            at, period = (np.concatenate(x) for x in zip(*proposed))
            if len(at):
                start, end = agreement.stretches(at, period)
                fits = end - start >= np.maximum(MIN_WORDS, 2 * period)
                runs = _distinct(np.concatenate((runs, np.stack((start, end, period), axis=1)[fits])))
        hashes, scale = longer, 2 * scale
    return runs


def _together(sizes: list[int]) -> Iterator[range]:
    """Neighbouring texts that are searched together."""
    first = total = 0
    for k, size in enumerate(sizes):
        if total and total + size > BATCH_CHARS:
            yield range(first, k)
            first, total = k, 0
        total += size
    yield range(first, len(sizes))


def text_runs(texts: list[str]) -> list[tuple[list[int], list[int], list[int], str]]:
    """Starts, lengths and periods of each text's runs, and its words without repetitions."""
    found = []
    for part in _together([len(t) for t in texts]):
        split = {k: words_of(texts[k]) for k in part}
        numbers: dict[str, int] = {}
        codes, firsts, at = [], [], 0
        for k in part:
            firsts.append(at)
            codes += [numbers.setdefault(w, len(numbers)) for w in split[k]]
            numbers[f" {k}"] = len(numbers)  # no word holds a space
            codes.append(numbers[f" {k}"])
            at = len(codes)
        runs = find_runs(np.array(codes, np.int64), max(map(len, split.values()), default=0))
        dropped = _covered(at, runs[:, 0] + runs[:, 2], runs[:, 1])
        cuts = np.searchsorted(runs[:, 0], [*firsts, at])
        for i, k in enumerate(part):
            words, own = split[k], runs[cuts[i] : cuts[i + 1]]
            if len(own):
                words = [w for w, gone in zip(words, dropped[firsts[i] : firsts[i] + len(words)].tolist()) if not gone]
            starts, lengths = own[:, 0] - firsts[i], own[:, 1] - own[:, 0]
            found.append((starts.tolist(), lengths.tolist(), own[:, 2].tolist(), " ".join(words)))
    return found


def periodic_runs(text: Column) -> Column:
    """A struct of the text's ``runs`` (start, length and period in words) and its ``collapsed`` text."""
    return batch_function(text_runs, FIELDS)(text)


def collapse_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``runs`` and ``collapsed`` of every document.

    ``runs`` lists start, length and period of each run, in words from 0, by start and period.
    ``collapsed`` has the words joined by one space, without those that a run repeats: of each
    run the first period stays, unless another run drops it.  A null or empty text has no runs
    and collapses to an empty one.  Repeated rows give repeated results, and other columns are
    not read.
    """
    found = docs.select(F.col(key).alias("key"), periodic_runs(F.col(text)).alias("found"))
    runs = F.transform(
        F.arrays_zip("found.starts", "found.lengths", "found.periods"),
        lambda r: F.struct(r["starts"].alias("start"), r["lengths"].alias("length"), r["periods"].alias("period")),
    )
    return found.select(F.col("key").alias(key), runs.alias("runs"), F.col("found.collapsed").alias("collapsed"))
