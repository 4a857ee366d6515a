"""Licence statements in texts, found with a suffix automaton of licence templates.

All templates go into one generalised suffix automaton over word numbers.  A text streams
through it word by word, which gives for every word the longest template part that ends
there (the matching statistics).  Long matches are then chained in template order into spans of
the text that cover a template.  Where spans overlap, the one that covers most words wins, and
among equals the one whose template is covered best: a text under a variant of a licence, which
has some words more, isn't taken for the plain one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.license_texts import TEMPLATES
from routewise.llm.text import plain_words, read_table, text_function

# Short forms that name a licence, with the label each one stands for.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

# Words that a match has at least, and that may lie between two matches of a chain.
MIN_MATCH = 3
MAX_GAP = 20
# A licence is found if a chain covers this share of a template, or this many of its words.
MIN_COVERED = 0.8
MIN_WORDS = 25

FIELDS = {
    "n_words": "long",
    "n_base": "long",
    "first_word": "long",
    "last_word": "long",
    "base_labels": "string",
    "labels": "string",
    "score": "double",
    "span_labels": "array<string>",
    "span_starts": "array<long>",
    "span_ends": "array<long>",
}


class TemplateAutomaton:
    """Generalised suffix automaton of all templates and phrases, on word numbers."""

    def __init__(self, phrases=PHRASES, templates=TEMPLATES):
        self.labels = [label for _, label in phrases] + [label for label, _ in templates]
        self.texts = [plain_words(t) for t, _ in phrases] + [plain_words(t) for _, t in templates]
        self.n_phrases = len(phrases)
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for t in self.texts for w in t}))}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = defaultdict(set)
        for k, words in enumerate(self.texts):
            last = 0
            for at, w in enumerate(words):
                last = self._extend(last, self.vocabulary[w])
                ends[last].add((k, at + 1))
        # Where each state's words end: its own places and those of all longer states.
        for s in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            if self.link[s] > 0:
                ends[self.link[s]] |= ends[s]
        self.ends = [sorted(ends[s]) for s in range(len(self.length))]
        self.phrases_at = [self._phrases(s) for s in range(len(self.length))]

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            known = self.next[last][word]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._new({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[state] = (
                known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
            )
        return state

    def _new(self, moves: dict[int, int], length: int, link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """A state for the shorter words of ``known``, which can now end in other places too."""
        copy = self._new(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _phrases(self, state: int) -> list[tuple[int, int]]:
        """Phrases that the state's longest word sequence ends with, and their lengths."""
        if not self.ends[state]:
            return []
        template, end = self.ends[state][0]
        longest = self.texts[template][end - self.length[state] : end]
        phrases = self.texts[: self.n_phrases]
        return [(k, len(p)) for k, p in enumerate(phrases) if longest[-len(p) :] == p]

    def scan(self, text: str) -> tuple[int, list[tuple[int, int]], dict[int, list[tuple[int, int, int]]]]:
        """Word count, places of phrases as (start, phrase), and long matches of each template.

        A match is (start in the text, start in the template, words).
        """
        words = plain_words(text)
        moves, link, length, phrases_at = self.next, self.link, self.length, self.phrases_at
        places, matches = [], defaultdict(list)
        state = matched = 0

        def keep(end: int) -> None:
            for k, template_end in self.ends[state]:
                if k >= self.n_phrases:
                    matches[k].append((end - matched, template_end - matched, matched))

        for i, w in enumerate(map(self.vocabulary.get, words)):
            if w is None:
                if matched >= MIN_MATCH:
                    keep(i)
                state = matched = 0
                continue
            if w not in moves[state]:
                if matched >= MIN_MATCH:
                    keep(i)
                while state and w not in moves[state]:
                    state = link[state]
                    matched = length[state]
            if w in moves[state]:
                state = moves[state][w]
                matched += 1
                for k, n in phrases_at[state]:
                    if n <= matched:
                        places.append((i + 1 - n, k))
        if matched >= MIN_MATCH:
            keep(len(words))
        return len(words), places, matches

    def chains(self, template: int, matches: list[tuple[int, int, int]]) -> list[tuple[int, float, int, int]]:
        """Words covered, share of the template, and start and end in the text of the best chain up to each match.

        The matches of a chain keep the template's order, don't overlap, and lie at most
        ``MAX_GAP`` words apart in the text.
        """
        size, found = len(self.texts[template]), []
        # By place in the template: words covered, and start and end in the text, of the best open chain that ends there.
        best: dict[int, tuple[int, int, int]] = {}
        for start, at, n in sorted(matches):
            covered, first = n, start
            for place, (words, begin, end) in best.items():
                if place <= at and end <= start <= end + MAX_GAP and words + n > covered:
                    covered, first = words + n, begin
            known = best.get(at + n)
            if not known or covered >= known[0] or start > known[2] + MAX_GAP:
                best[at + n] = (covered, first, start + n)
            found.append((covered, covered / size, first, start + n))
        return found

    def spans(self, matches: dict[int, list[tuple[int, int, int]]]) -> tuple[list[tuple[int, int, str]], float]:
        """Start, end and label of covered spans that don't overlap, and the largest share of any template."""
        options = [(*chain, self.labels[k]) for k, found in matches.items() for chain in self.chains(k, found)]
        chosen: list[tuple[int, int, str]] = []
        for covered, share, start, end, label in sorted(options, key=lambda o: (-o[0], -o[1], o[3] - o[2], o[2], o[4])):
            if share >= MIN_COVERED or covered >= MIN_WORDS:
                at = bisect_left(chosen, (end,))
                if not at or chosen[at - 1][1] <= start:
                    chosen.insert(at, (start, end, label))
        return chosen, max((o[1] for o in options), default=0.0)


def scanner(phrases=PHRASES, templates=TEMPLATES):
    """A column function: text to a struct of ``FIELDS``."""
    automaton = TemplateAutomaton(phrases, templates)

    def scan(text: str) -> tuple:
        n_words, places, matches = automaton.scan(text)
        base = {automaton.labels[k] for _, k in places}
        spans, share = automaton.spans(matches)
        starts = [start for start, _ in places]
        return (
            n_words,
            len(places),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(base)),
            ",".join(sorted(base | {label for _, _, label in spans})),
            1.0 if places else share,
            [label for _, _, label in spans],
            [start for start, _, _ in spans],
            [end for _, end, _ in spans],
        )

    return text_function(scan, FIELDS)


def scan_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Licence findings per document: ``key`` and the columns of ``FIELDS``.

    ``n_base`` counts the places of the naming phrases, whose first and last start are
    ``first_word`` and ``last_word``.  ``labels`` adds licences whose text or notice the document
    holds, as a whole or in a longer part; ``spans`` says where, with label, first word and end in
    words.  ``score`` is the largest covered share of a template, 1 for a naming phrase.  A
    null or empty text has no words, no labels and score 0.  Repeated rows give repeated results,
    and other columns of ``docs`` are not read.
    """
    found = docs.select(F.col(key).alias("key"), scanner()(F.col(text)).alias("found"))
    spans = F.transform(
        F.arrays_zip("found.span_labels", "found.span_starts", "found.span_ends"),
        lambda s: F.struct(s["span_labels"].alias("label"), s["span_starts"].alias("start"), s["span_ends"].alias("end")),
    )
    columns = [F.col(f"found.{name}") for name in FIELDS if not name.startswith("span_")]
    return found.select(F.col("key").alias(key), *columns, spans.alias("spans"))


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence findings in every document."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
