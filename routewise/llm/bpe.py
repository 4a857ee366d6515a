"""BPE token ids of texts, with chunks that texts share encoded once.

A rolling hash over the bytes cuts every text into chunks at places that depend on the
neighbouring bytes only, so passages that several texts share give the same chunks.  Each
task remembers the tokens of recent chunks, and of words for chunks that it meets first.
Where two chunks meet, the words around the cut are encoded together; if that differs from
the chunks' own tokens, the chunks are joined and encoded anew until both agree.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections import OrderedDict
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.text import read_table, text_function

TOKENIZER_FILE = "word_bpe_49k.json"
HASH_BYTES = 16
CHUNK_BYTES = 2048
KEPT_CHUNKS = 8_000
KEPT_WORDS = 600_000

FIELDS = {"ids": "binary", "decoded": "string"}
DIGEST_FIELDS = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}

Tokens = tuple[bytes, bytes]  # ids as little-endian unsigned 32-bit integers, decoded text


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def chunk_cuts(data: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[int]:
    """Ends of content-defined chunks: the first white space after each hash hit, and the end."""
    values = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    step = 1
    while step < HASH_BYTES and len(values) > step:
        values = values[:-step] * np.uint64(0xD6E8FEB86659FD93) + values[step:]
        values ^= values >> np.uint64(31)
        step *= 2
    hits = np.flatnonzero(values % np.uint64(chunk_bytes) == 0) + HASH_BYTES
    cuts = [0]
    for hit in hits.tolist():
        if hit >= cuts[-1]:
            at = data.find(b" ", hit)
            if at < 0:
                break
            cuts.append(at + 1)
    if cuts[-1] < len(data):
        cuts.append(len(data))
    return cuts[1:]


class ChunkEncoder:
    """Encodes and decodes whole texts exactly as the tokenizer at ``path`` does.

    For tokenizers that drop white space and decode by joining tokens with spaces, as
    checked when loading.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        sample = self.tokenizer.encode(" a \n b", add_special_tokens=False)
        if self.tokenizer.decode(sample.ids, skip_special_tokens=False) != " ".join(sample.tokens):
            raise ValueError(f"{path} doesn't decode by joining its tokens with spaces")
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.names = [b""] * (max(names.values()) + 1)
        for name, number in names.items():
            self.names[number] = name.encode()
        self.words: dict[bytes, Tokens] = {}
        self.chunks: OrderedDict[bytes, Tokens] = OrderedDict()

    def _encoded(self, pieces: list[bytes]) -> list[Tokens]:
        found = self.tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)
        ids = [encoding.ids for encoding in found]
        return [(array("I", i).tobytes(), b" ".join([self.names[x] for x in i])) for i in ids]

    def _chunk(self, chunk: bytes) -> Tokens:
        key = hashlib.blake2b(chunk, digest_size=16).digest()
        known = self.chunks.get(key)
        if known is None:
            words = chunk.split()
            if len(self.words) > KEPT_WORDS:
                self.words.clear()
            new = list({w for w in words if w not in self.words})
            if new:
                self.words.update(zip(new, self._encoded(new)))
            found = [self.words[w] for w in words]
            known = b"".join([ids for ids, _ in found]), b" ".join([text for _, text in found if text])
            self.chunks[key] = known
            if len(self.chunks) > KEPT_CHUNKS:
                self.chunks.popitem(last=False)
        else:
            self.chunks.move_to_end(key)
        return known

    def _agrees(self, left: bytes, right: bytes) -> bool:
        """Whether the whole words around a cut have the same tokens together as apart."""
        pair = left.rsplit(None, 1)[-1:] + right.split(None, 1)[:1]
        if len(pair) < 2:
            return True
        together, first, second = self._encoded([b" ".join(pair), *pair])
        return together[0] == first[0] + second[0]

    def encode(self, text: str) -> Tokens:
        data = text.encode()
        start, before, parts = 0, b"", []
        for end in chunk_cuts(data):
            chunk = data[start:end]
            if before and not self._agrees(before, chunk):
                parts.pop()
                before += chunk
                parts += self._encoded([before])
            else:
                parts.append(self._chunk(chunk))
                before = chunk
            start = end
        return b"".join([ids for ids, _ in parts]), b" ".join([decoded for _, decoded in parts if decoded])


_encoders: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """This process's encoder for a tokenizer file, with what it remembers."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]


def tokens(path: str | None = None) -> Callable[[Column], Column]:
    """Column function: a text's token ids (little-endian unsigned 32-bit) and its decoded text."""
    path = path or default_tokenizer()

    def encode(text: str) -> tuple:
        ids, decoded = encoder(path).encode(text)
        return ids, decoded.decode()

    return text_function(encode, FIELDS)


def token_digests(path: str | None = None) -> Callable[[Column], Column]:
    """Column function: number of tokens, and SHA-256 of ids and decoded text, computed in the same task."""
    path = path or default_tokenizer()

    def digest(text: str) -> tuple:
        ids, decoded = encoder(path).encode(text)
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return text_function(digest, DIGEST_FIELDS)


def encode_documents(docs: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """``docs`` with columns ``ids`` and ``decoded`` in place of any of that name.

    A null or empty text has no tokens and decodes to "".
    """
    kept = [c for c in docs.columns if c not in FIELDS]
    return docs.select(*kept, tokens(path)(F.col(text)).alias("ids")).select(*kept, "ids.*")


def digest_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", path: str | None = None) -> DataFrame:
    """``key`` and the columns of ``DIGEST_FIELDS`` per document; a null text counts as empty."""
    return docs.select(key, token_digests(path)(F.col(text)).alias("found")).select(key, "found.*")


def token_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of every document."""
    return digest_documents(read_table(spark, base_dir, "documents"))
