"""Byte-level BPE encoding and decoding with a fixed vocabulary.

A piece of text is encoded left to right by its longest matching tokens,
found in the trie of an Aho-Corasick automaton whose strings are the
tokens' bytes as Latin-1 characters. A token may follow another only if
merging their joined bytes gives back exactly these two; a sequence whose
neighbours are all compatible is the one that the merges produce, so a
misfit only steps back to a shorter match. Compatibility is remembered per
pair and encodings per piece, so time is linear in the text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caixaforte.llm.texts import pack, per_text

# The split pattern that belongs to the vocabulary files: text is cut into
# these pieces and no token crosses a cut.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 1_000_000  # entries of each memo before it starts afresh


def read_ranks(path: str) -> list[bytes]:
    """Tokens by id from a rank file (a line has a token in base 64 and its id)."""
    with open(path, "rb") as f:
        ranked = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in f if line.strip())}
    return [ranked[i] for i in range(len(ranked))]


class ByteBpe:
    """Encoder and decoder of one vocabulary; ``tokens`` lists the byte strings by id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.rank = {t: i for i, t in enumerate(tokens)}
        self.packed = {t: i.to_bytes(4, "little") for i, t in enumerate(tokens)}
        self.width = max(map(len, tokens))
        self.matcher = ahocorasick.Automaton()
        for t in tokens:
            self.matcher.add_word(t.decode("latin-1"), len(t))
        self.split = regex.compile(SPLIT)
        self.edges: tuple[dict, dict] = ({}, {})
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.pieces: dict[str, bytes] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes this one: what the merges leave before the last."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [self.rank.get(a + b, len(self.tokens)) for a, b in zip(parts, parts[1:])]
            i = min(range(len(ranks)), key=ranks.__getitem__)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The tokens that lie in turn at one end (0 left, 1 right) while the
        merges build ``token``, each with the rank of the merge that ends it."""
        found = self.edges[side].get(token)
        if found is None:
            halves = self.halves(token)
            inner = self.edge(halves[side], side) if halves else []
            found = [*inner[:-1], (inner[-1][0], self.rank[token])] if inner else []
            found = self.edges[side][token] = [*found, (token, len(self.tokens))]
        return found

    def compatible(self, left: bytes, right: bytes) -> bool:
        """Whether the merges leave ``left`` and ``right`` as they are side by
        side: no merge across the cut comes before those that use up the
        tokens beside it. Of equal ranks, the merge further left comes first."""
        ends, starts = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        fits = True
        while fits and i < len(ends) and j < len(starts):
            (a, a_until), (b, b_until) = ends[i], starts[j]
            across = self.rank.get(a + b, len(self.tokens))
            fits = across == len(self.tokens) or across >= a_until or across > b_until
            if a_until <= b_until:
                i += 1
            else:
                j += 1
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[left, right] = fits
        return fits

    def longest(self, chars: str, data: bytes, at: int) -> bytes:
        """The longest token that ``data`` has from ``at`` on; ``chars`` is ``data`` as Latin-1."""
        token = data[at:at + self.matcher.longest_prefix(chars[at:at + self.width])]
        return token if token in self.rank else self.shorter(token)

    def shorter(self, token: bytes) -> bytes:
        """The next shorter token that ``token`` begins with, or nothing."""
        token = token[:-1]
        while token and token not in self.rank:
            token = token[:-1]
        return token

    def encode_piece(self, data: bytes) -> list[bytes]:
        if data in self.rank:
            return [data]
        chars, pairs = data.decode("latin-1"), self.pairs
        dead = set()  # cuts from which the rest can't be encoded
        path: list[bytes] = []
        at, token = 0, self.longest(chars, data, 0)
        while True:
            end = at + len(token)
            if end not in dead:
                fits = not path or pairs.get((path[-1], token))
                if fits is None:
                    fits = self.compatible(path[-1], token)
                if fits:
                    path.append(token)
                    if end == len(data):
                        return path
                    at, token = end, self.longest(chars, data, end)
                    continue
            token = self.shorter(token)
            if not token:  # nothing fits after this cut: shorten the token before it
                dead.add(at)
                token = path.pop()
                at -= len(token)

    def encode_packed(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        known, out = self.pieces, []
        for piece in self.split.findall(text):
            ids = known.get(piece)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = b"".join([self.packed[t] for t in self.encode_piece(piece.encode())])
                known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> list[int]:
        return unpack_ids(self.encode_packed(text))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def unpack_ids(packed: bytes) -> list[int]:
    ids = array("I", packed)
    if ids.itemsize != 4 or os.sys.byteorder != "little":
        return [int.from_bytes(packed[i:i + 4], "little") for i in range(0, len(packed), 4)]
    return ids.tolist()


def encoder(docs: DataFrame, ranks: str | None = None):
    """Builds a task's encoder. The driver reads the rank file (by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names) and
    broadcasts it: its size is that of the vocabulary."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(path))
    return lambda: ByteBpe(shared.value)


def encode_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """The documents with their token ids in ``token_ids`` (packed as
    little-endian unsigned 32-bit integers) and ``n_tokens``. A null or
    empty text has no tokens; columns of these names are replaced."""
    make = encoder(docs, ranks)

    def of_task():
        bpe = make()

        def of(text: bytes):
            ids = bpe.encode_packed(text.decode())
            return ids, len(ids) // 4
        return of

    out = per_text(pack(docs), of_task, {"token_ids": "binary", "n_tokens": "long"})
    own = [c for c in docs.columns if c.lower() not in ("token_ids", "n_tokens")]
    return out.select(*[F.col(f"row.`{c}`") for c in own], "token_ids", "n_tokens")


def token_digests(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its packed ids
    and of the bytes that the ids decode to, which proves the round trip
    without carrying the texts."""
    make = encoder(docs, ranks)

    def of_task():
        bpe = make()

        def of(text: bytes):
            ids = bpe.encode_packed(text.decode())
            back = bpe.decode(unpack_ids(ids))
            return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back).hexdigest()
        return of

    out = per_text(pack(docs), of_task, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"})
    return out.select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
