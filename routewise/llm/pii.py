"""Personal data in texts: fixed patterns, and a character model that finds what they miss.

The model reads windows of characters with a bidirectional LSTM and chooses the most likely
sequence of kinds with a conditional random field.  It learns from spans that patterns label
in a bounded sample of texts.  Windows overlap; each decides on the characters that lie
nearest to its middle, and spans are put together over the whole text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.text import batch_function, read_table, sample_texts
from routewise.session import job_dir

KINDS = ["email", "ip", "card", "phone", "secret"]
BASE_KINDS = KINDS[:4]

# Texts that the model learns from at most, chosen by a hash.
TRAINING_TEXTS = 1_500
CANDIDATES = 20_000
TRAINING_WINDOWS = 4_000
TRAINING_CHARS = 20_000  # texts of this length or more are searched like all others, but not learned from
TRAINING_WINDOW = 96
# Characters that the model reads at once, and how many of them the next window reads again.
WINDOW = 256
OVERLAP = 32
# Windows that are read together.
WINDOWS = 1024
HIDDEN = 10
STEPS = 200
BATCH = 64
SEED = 11

FIELDS = {
    "n_email": "long",
    "n_ip": "long",
    "n_card": "long",
    "n_phone": "long",
    "base_sha256": "string",
    "spans": "string",
}

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A credential given a value, as in configuration files.
SECRET = re.compile(r"(?:token|secret|password|api_?key)\s*[:=]\s*[\"']?([^\s\"']{11,}[^\s\"'.,;:)])", re.IGNORECASE)
CREDENTIAL_WORDS = ("token", "secret", "password", "api_key", "apikey")

Span = tuple[int, int, str]  # start, end, kind


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches from left to right: each @ with the address characters before it and the domain after."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers by fixed patterns, by start and kind."""
    found = [(start, end, "email") for start, end in _emails(text)]
    if re.search("[0-9]", text):
        for match in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in match[0].split(".")):
                found.append((*match.span(), "ip"))
        for match in CARD.finditer(text):
            if 12 <= len(digits := re.sub("[ -]", "", match[0])) <= 19 and passes_luhn(digits):
                found.append((*match.span(), "card"))
        for match in PHONE.finditer(text):
            if 9 <= len(re.findall("[0-9]", match[0])) <= 15:
                found.append((*match.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def names_credentials(text: str) -> bool:
    folded = text.casefold()
    return any(word in folded for word in CREDENTIAL_WORDS)


def secret_spans(text: str) -> list[Span]:
    """Values given to credentials, of any characters but quotes and white space."""
    return [(*m.span(1), "secret") for m in SECRET.finditer(text)] if names_credentials(text) else []


def labelled_spans(text: str) -> list[Span]:
    """What the model learns from: pattern matches, and values given to credentials."""
    return base_spans(text) + secret_spans(text)


def character_classes(text: str) -> np.ndarray:
    """Printable ASCII characters as 1 to 95, white space as 96, letters beyond as 97, others as 98."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    found = np.where((codes >= 32) & (codes < 127), codes - 31, 98).astype(np.int64)
    found[np.isin(codes, (9, 10, 13))] = 96
    found[codes >= 0xC0] = 97
    return found


CLASSES = 99
TAGS = len(KINDS) + 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class SpanModel:
    """Weights: for each direction input and recurrent gates, then output layer and tag transitions.

    ``lengths`` holds the shortest and longest spans of each kind that the model was shown.
    """

    weights: dict[str, np.ndarray]
    lengths: dict[str, tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def new(cls) -> SpanModel:
        random = np.random.default_rng(SEED)
        weights = {"out": random.normal(0, 0.2, (2 * HIDDEN, TAGS)), "bias": np.zeros(TAGS), "move": np.zeros((TAGS, TAGS))}
        for side in ("left", "right"):
            weights[f"{side}_in"] = random.normal(0, 0.3, (CLASSES, 4 * HIDDEN))
            weights[f"{side}_in"][:, HIDDEN : 2 * HIDDEN] += 1  # remember at first
            weights[f"{side}_back"] = random.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
        return cls({k: w.astype(np.float32) for k, w in weights.items()})

    def _read(self, chars: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states along the windows (rows of ``chars``), with what the gradient needs."""
        inputs, back = self.weights[f"{side}_in"][chars], self.weights[f"{side}_back"]
        h = c = np.zeros((len(chars), HIDDEN), np.float32)
        states, kept = np.empty((*chars.shape, HIDDEN), np.float32), []
        for t in range(chars.shape[1]):
            z = inputs[:, t] + h @ back
            gates = _sigmoid(z[:, : 3 * HIDDEN])
            enter, keep, leave = np.split(gates, 3, axis=1)
            new = np.tanh(z[:, 3 * HIDDEN :])
            before, c = c, keep * c + enter * new
            shown = np.tanh(c)
            kept.append((h, before, enter, keep, leave, new, shown))
            h = leave * shown
            states[:, t] = h
        return states, kept

    def _read_slopes(self, chars: np.ndarray, side: str, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        back = self.weights[f"{side}_back"]
        own, gates = np.zeros_like(back), np.empty((*chars.shape, 4 * HIDDEN), np.float32)
        dh = dc = np.zeros((len(chars), HIDDEN), np.float32)
        for t in reversed(range(chars.shape[1])):
            h, before, enter, keep, leave, new, shown = kept[t]
            dh = dh + slope[:, t]
            dc = dc + dh * leave * (1 - shown**2)
            dz = np.concatenate(
                (
                    dc * new * enter * (1 - enter),
                    dc * before * keep * (1 - keep),
                    dh * shown * leave * (1 - leave),
                    dc * enter * (1 - new**2),
                ),
                axis=1,
            )
            gates[:, t] = dz
            own += h.T @ dz
            dh, dc = dz @ back.T, dc * keep
        inputs = np.zeros_like(self.weights[f"{side}_in"])
        order = np.argsort(chars, axis=None, kind="stable")
        used, firsts = np.unique(chars.ravel()[order], return_index=True)
        inputs[used] = np.add.reduceat(gates.reshape(-1, 4 * HIDDEN)[order], firsts)
        return {f"{side}_in": inputs, f"{side}_back": own}

    def _emissions(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        left, kept_left = self._read(chars, "left")
        right, kept_right = self._read(chars[:, ::-1], "right")
        states = np.concatenate((left, right[:, ::-1]), axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states, kept_left, kept_right

    def slopes(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log likelihood of the tag sequences."""
        scores, states, kept_left, kept_right = self._emissions(chars)
        move, (rows, size) = self.weights["move"], chars.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, size):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + move, 1)
        for t in reversed(range(size - 1)):
            behind[:, t] = _log_sum(move + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        wrong = np.exp(ahead + behind - total)
        pairs = ahead[:, :-1, :, None] + move + (scores + behind)[:, 1:, None] - total[..., None]
        moves = np.exp(pairs).sum((0, 1))
        np.subtract.at(moves, (tags[:, :-1], tags[:, 1:]), 1)
        wrong[np.arange(rows)[:, None], np.arange(size), tags] -= 1
        wrong /= rows
        slope = wrong @ self.weights["out"].T
        return {
            "out": np.tensordot(states, wrong, ((0, 1), (0, 1))),
            "bias": wrong.sum((0, 1)),
            "move": moves / rows,
            **self._read_slopes(chars, "left", kept_left, slope[..., :HIDDEN]),
            **self._read_slopes(chars[:, ::-1], "right", kept_right, slope[:, ::-1, HIDDEN:]),
        }

    def _states(self, chars: np.ndarray, side: str) -> np.ndarray:
        """Twice the hidden states of ``_read``, by time and window, without what only a gradient needs."""
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, so that one call serves all gates.  Their factors of
        # one half are left out: states are twice as large, and the weights that read them half.
        half = np.repeat(np.float32([0.5, 1]), [3 * HIDDEN, HIDDEN])
        inputs, back = self.weights[f"{side}_in"] * half, self.weights[f"{side}_back"] * half / 2
        columns = np.ascontiguousarray(chars.T)
        states = np.empty((*columns.shape, HIDDEN), np.float32)
        h, c, entered = np.zeros((3, len(chars), HIDDEN), np.float32)
        z, read = np.empty((2, len(chars), 4 * HIDDEN), np.float32)
        gates, new = z[:, : 3 * HIDDEN], z[:, 3 * HIDDEN :]
        for t, column in enumerate(columns):
            inputs.take(column, axis=0, out=read, mode="clip")
            np.matmul(h, back, out=z)
            z += read
            np.tanh(z, out=z)
            gates += 1
            c *= gates[:, HIDDEN : 2 * HIDDEN]
            np.multiply(gates[:, :HIDDEN], new, out=entered)
            c += entered
            c *= 0.5
            h = states[t]
            np.tanh(c, out=h)
            h *= gates[:, 2 * HIDDEN :]
        return states

    def tags(self, chars: np.ndarray) -> np.ndarray:
        """The most likely tags of each window."""
        out, move = self.weights["out"] / 2, self.weights["move"]
        right = self._states(chars[:, ::-1], "right")[::-1]
        scores = self._states(chars, "left") @ out[:HIDDEN] + right @ out[HIDDEN:] + self.weights["bias"]
        # A character with a tag takes part in two transitions.  Where each loses more by its tag
        # than these can gain, no tags at all are the most likely ones.
        most = np.maximum.reduce([scores[..., k] for k in range(1, TAGS)])
        lost = (scores[..., 0] - most).min(axis=0)
        open_ = np.flatnonzero(lost <= 2 * (move.max() - move[0, 0]))
        found = np.zeros(chars.shape, np.int64)
        if len(open_):
            found[open_] = self._decoded(scores[:, open_])
        return found

    def _decoded(self, scores: np.ndarray) -> np.ndarray:
        """The best sequence of tags for scores by time, window and tag."""
        scores, move = np.ascontiguousarray(scores.transpose(0, 2, 1)), self.weights["move"]
        best = scores.copy()
        for t in range(1, len(scores)):
            best[t] += (best[t - 1][:, None] + move[:, :, None]).max(axis=0)
        found = np.empty((len(scores), scores.shape[2]), np.int64)
        found[-1] = best[-1].argmax(axis=0)
        for t in reversed(range(len(scores) - 1)):
            found[t] = (best[t] + move[:, found[t + 1]]).argmax(axis=0)
        return found.T

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int = STEPS) -> None:
        random = np.random.default_rng(SEED)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            some = random.integers(0, len(chars), min(BATCH, len(chars)))
            for k, g in self.slopes(chars[some], tags[some]).items():
                g = np.clip(g, -1, 1)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
                self.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)


def windows_of(size: int, window: int, overlap: int) -> np.ndarray:
    """Starts of windows that cover ``size`` characters."""
    return np.arange(0, max(1, size - overlap), window - overlap)


def _cut(values: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    padded = np.concatenate((values, np.zeros(window, values.dtype)))
    return padded[starts[:, None] + np.arange(window)]


def fit_spans(texts: list[str]) -> SpanModel | None:
    """A model of the labelled spans of some texts; None if they have none."""
    chars, tags, lengths = [], [], {}
    for text in texts:
        found = np.zeros(len(text), np.int64)
        for start, end, kind in labelled_spans(text):
            found[start:end] = KINDS.index(kind) + 1
            least, most = lengths.get(kind, (end - start, 0))
            lengths[kind] = min(least, end - start), max(most, end - start)
        starts = windows_of(len(text), TRAINING_WINDOW, OVERLAP)
        cut = _cut(found, starts, TRAINING_WINDOW)
        has = cut.any(axis=1)
        has[:: max(1, len(starts) // 2)] = True  # and some windows without spans
        chars.append(_cut(character_classes(text), starts, TRAINING_WINDOW)[has])
        tags.append(cut[has])
    if not tags or not any(t.any() for t in tags):
        return None
    model = SpanModel.new()
    model.lengths = lengths
    order = np.random.default_rng(SEED).permutation(sum(map(len, tags)))[:TRAINING_WINDOWS]
    model.fit(np.concatenate(chars)[order], np.concatenate(tags)[order])
    return model


def model_spans(model: SpanModel, texts: list[str]) -> list[list[Span]]:
    """The model's spans of each text.  All texts are read as a whole, in overlapping windows.

    A span of less than half or over twice the length of any that the model learned from isn't
    one of that kind.
    """

    def likely(span: Span) -> bool:
        least, most = model.lengths.get(span[2], (1, 0))
        return least <= 2 * (span[1] - span[0]) <= 4 * most

    spans: list[list[Span]] = [[] for _ in texts]
    starts = [windows_of(len(text), WINDOW, OVERLAP) for text in texts]
    first = 0
    while first < len(texts):
        # Some texts at a time; a long one can have more windows than that.
        last, count = first + 1, len(starts[first])
        while last < len(texts) and count + len(starts[last]) <= WINDOWS:
            count += len(starts[last])
            last += 1
        tags = np.empty((count, WINDOW), np.int8)
        done = 0
        chars = [(character_classes(texts[k]), starts[k]) for k in range(first, last)]
        for part in _cut_parts(chars):
            tags[done : done + len(part)] = model.tags(part)
            done += len(part)
        row = 0
        for k in range(first, last):
            own = tags[row : row + len(starts[k])]
            row += len(own)
            if own.any():
                spans[k] = [s for s in _joined(own, len(texts[k])) if likely(s)]
        first = last
    return spans


def _cut_parts(texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
    """Windows of characters, at most ``WINDOWS`` at a time."""
    if len(texts) > 1:
        yield np.concatenate([_cut(chars, starts, WINDOW) for chars, starts in texts])
        return
    ((chars, starts),) = texts
    for at in range(0, len(starts), WINDOWS):
        yield _cut(chars, starts[at : at + WINDOWS], WINDOW)


def _joined(tags: np.ndarray, size: int) -> list[Span]:
    """Spans of a text from its windows, each of which decides on the characters nearest to its middle."""
    edge = OVERLAP // 2
    middle = tags[:, edge : WINDOW - edge].ravel()
    whole = np.concatenate((tags[0, :edge], middle, tags[-1, WINDOW - edge :]))[:size]
    cuts = np.r_[0, np.flatnonzero(np.diff(whole)) + 1, size].tolist()
    return [(start, end, KINDS[whole[start] - 1]) for start, end in zip(cuts, cuts[1:]) if whole[start]]


def all_spans(model: SpanModel | None, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """Base spans, and those with secrets and the model's added, of each text.

    The model adds what no other span touches.
    """
    found = []
    for text, more in zip(texts, model_spans(model, texts) if model else [[]] * len(texts)):
        base = base_spans(text)
        sure = base + secret_spans(text)
        free = [m for m in more if not any(m[0] < end and start < m[1] for start, end, _ in sure)]
        found.append((base, sorted(sure + free, key=lambda s: (s[0], KINDS.index(s[2])))))
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def training_texts(docs: DataFrame, text: str) -> list[str]:
    """At most ``TRAINING_TEXTS`` texts with a digit, an @ or a credential's name, and a third as many of any kind.

    They are chosen by a hash from the ``CANDIDATES`` texts with the lowest ones, so that only
    these are searched and written.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "training-texts")
    texts = docs.select(F.col(text).alias("text")).where(F.length("text") < TRAINING_CHARS)
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    # Hashes are even, so the share of the wanted texts among all gives the limit.
    share = min(1.0, CANDIDATES / max(1, docs.count()))
    limit = min(2**63 - 1, int((2 * share - 1) * 2**63))
    hashed.where(F.col("hash") <= F.lit(limit)).select("text").write.parquet(folder)
    texts = spark.read.parquet(folder)
    telling = F.col("text").rlike(f"(?i)[0-9@]|{'|'.join(CREDENTIAL_WORDS)}")
    return sample_texts(texts.where(telling), TRAINING_TEXTS) + sample_texts(texts, TRAINING_TEXTS // 3)


def _learned(docs: DataFrame, text: str):
    return docs.sparkSession.sparkContext.broadcast(fit_spans(training_texts(docs, text)))


def personal_data(docs: DataFrame, text: str = "text") -> Callable[[Column], Column]:
    """Learn from ``docs``; column function: a text to a struct of ``FIELDS``."""
    model = _learned(docs, text)

    def find(texts: list[str]) -> list[tuple]:
        rows = []
        for base, spans in all_spans(model.value, texts):
            counts = [sum(s[2] == kind for s in base) for kind in BASE_KINDS]
            rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
        return rows

    return batch_function(find, FIELDS)


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Personal data per document: ``key`` and the columns of ``FIELDS``.

    Spans are listed as kind:start:end in characters, end exclusive.  A null or empty text has
    none.  Repeated rows give repeated results, and other columns are not read.
    """
    return docs.select(key, personal_data(docs, text)(F.col(text)).alias("found")).select(key, "found.*")


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans as one."""
    parts, end = [], 0
    for start, stop, kind in spans:
        if start >= end:
            parts += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def mask_personal_data(docs: DataFrame, text: str = "text", size: str = "n_chars") -> DataFrame:
    """``docs`` with personal data masked in ``text``, and ``size`` brought up to date if there.

    A null text stays null.
    """
    model = _learned(docs, text)

    def mask(texts: list[str]) -> list[tuple]:
        return [(masked(t, spans),) for t, (_, spans) in zip(texts, all_spans(model.value, texts))]

    clean = F.when(F.col("row")[text].isNotNull(), F.col("found.text"))
    new = {text: clean, size: F.length(clean).cast("long")}
    found = docs.select(F.struct("*").alias("row"), batch_function(mask, {"text": "string"})(F.col(text)).alias("found"))
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, base_dir, "documents"))
