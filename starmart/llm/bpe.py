"""Byte-pair encoding and decoding of whole texts.

``BytePairModel`` reads a byte-level tokenizer file (``.json``) and gives the
same ids as the ``tokenizers`` library. Words are merged with a segment tree
over the ranks of their adjacent token pairs: the root names the leftmost pair
of lowest rank, a merge changes at most three leaves, and each change costs one
path to the root. Trees of many words are kept in one array and merged together,
and each distinct word is merged once per worker.

Token ids are stored packed, as little-endian unsigned 32-bit integers in a
binary column, so that a text of n tokens takes 4 n bytes.
"""

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

KNOWN_PIECES = 200_000  # pieces a worker remembers before it starts afresh
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# The split of byte-level tokenizers: contractions, letters, numbers, other signs, white space.
WORD_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_WORDS = regex.compile(WORD_PATTERN)
# A space between two white-space characters, or between one and the end: text can't be cut there.
_TANGLED_SPACE = re.compile(rf" (?<=[{_SPACE}] )(?=[{_SPACE}]|\Z)")
_NO_PAIR = np.iinfo(np.int64).max
_POSITION_BITS = 32
_TREE_CELLS = 1 << 20  # leaves merged together


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the rest follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class UnsupportedTokenizer(ValueError):
    """The file isn't a plain byte-level BPE tokenizer."""


class BytePairModel:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if (splitter.get("type"), splitter.get("add_prefix_space"), splitter.get("use_regex", True)) != ("ByteLevel", False, True) \
                or spec.get("normalizer") or model.get("type", "BPE") != "BPE" or model.get("ignore_merges"):
            raise UnsupportedTokenizer(path)
        alphabet, vocab = byte_alphabet(), model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._byte_id = np.zeros(256, np.int64)
        for char, byte in alphabet.items():
            self._byte_id[byte] = vocab[char]
        left, right = (np.array([vocab[p[side]] for p in pairs], np.int64) for side in (0, 1))
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self._pair_keys, self._pair_ranks = keys[order], order
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        pieces = {i: bytes(alphabet[c] for c in token) for token, i in vocab.items() if all(c in alphabet for c in token)}
        pieces |= {i: token.encode() for token, i in self.special.items()}
        sizes = np.zeros(max(pieces) + 1, np.int64)
        for i, piece in pieces.items():
            sizes[i] = len(piece)
        self._token_size, self._token_start = sizes, np.concatenate([[0], np.cumsum(sizes)[:-1]])
        self._token_bytes = np.frombuffer(b"".join(pieces[i] for i in sorted(pieces)), np.uint8)
        self._known: dict[str, bytes] = {}  # packed ids of pieces
        self._spaced: dict[str, bytes] = {}  # the same, of pieces that follow a space

    def ranks(self) -> dict[bytes, int]:
        """Bytes of every ordinary token and its id."""
        starts, sizes, special = self._token_start, self._token_size, set(self.special.values())
        raw = self._token_bytes.tobytes()
        return {raw[a:a + n]: i for i, (a, n) in enumerate(zip(starts.tolist(), sizes.tolist())) if n and i not in special}

    # -- merging ---------------------------------------------------------------

    def _keys(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """What the tree compares: the pair's rank, then its position; no pair sorts last."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pair_keys, pair), len(self._pair_keys) - 1)
        return np.where((self._pair_keys[at] == pair) & (left >= 0) & (right >= 0),
                        self._pair_ranks[at] << _POSITION_BITS | position, _NO_PAIR)

    def _merge(self, words: list[bytes], leaves: int) -> list[bytes]:
        """Packed ids of words of 2 to ``leaves`` bytes; ``leaves`` is a power of two.

        Row w of each array is word w, addressed as w * width + column."""
        count, width = len(words), leaves + 1
        size = np.fromiter(map(len, words), np.int64, count)
        token = np.full((count, width), -1, np.int64)
        token[np.arange(width) < size[:, None]] = self._byte_id[np.frombuffer(b"".join(words), np.uint8)]
        tree = np.full((count, 2 * leaves), _NO_PAIR, np.int64)
        tree[:, leaves:] = self._keys(token[:, :-1], token[:, 1:], np.arange(leaves))
        step = leaves
        while step > 1:
            np.minimum(tree[:, step:2 * step:2], tree[:, step + 1:2 * step:2], out=tree[:, step // 2:step])
            step //= 2
        after = np.tile(np.arange(1, width + 1, dtype=np.int32), count)  # next token's column
        before = np.tile(np.arange(-1, width - 1, dtype=np.int32), count)
        token, tree = token.reshape(-1), tree.reshape(-1)
        word = np.flatnonzero(tree[1::2 * leaves] != _NO_PAIR)
        root = tree[word * (2 * leaves) + 1]
        while len(word):
            row, top = word * width, word * (2 * leaves)
            at = root & ((1 << _POSITION_BITS) - 1)
            new = self._merged[root >> _POSITION_BITS]
            gone = after[row + at].astype(np.int64)
            follow = np.minimum(after[row + gone], leaves).astype(np.int64)
            lead = before[row + at].astype(np.int64)
            token[row + at] = new
            token[row + gone] = -1
            after[row + at] = follow
            before[row + follow] = at
            led = np.flatnonzero(lead >= 0)
            lead, led_top = lead[led], top[led]
            keys = self._keys(np.concatenate([new, token[row[led] + lead]]), np.concatenate([token[row + follow], new[led]]),
                              np.concatenate([at, lead]))
            inner = np.flatnonzero(gone < leaves)
            tree[top[inner] + leaves + gone[inner]] = _NO_PAIR
            base, node = np.concatenate([top, led_top, top[inner]]), np.concatenate([at, lead, gone[inner]]) + leaves
            tree[(base + node)[:len(keys)]] = keys
            for _ in range(leaves.bit_length() - 1):
                node >>= 1
                child = base + 2 * node
                tree[base + node] = np.minimum(tree[child], tree[child + 1])
            root = tree[top + 1]
            more = root != _NO_PAIR
            word, root = word[more], root[more]
        left = token >= 0
        packed = token[left].astype("<u4").tobytes()
        stops = (np.cumsum(left.reshape(count, width).sum(axis=1)) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *stops[:-1]], stops)]

    def _merge_all(self, words: Iterable[str]) -> dict[str, bytes]:
        out, by_size = {}, {}
        for word in words:
            raw = word.encode("utf-8", "surrogatepass")
            if len(raw) == 1:
                out[word] = int(self._byte_id[raw[0]]).to_bytes(4, "little")
            else:
                by_size.setdefault(1 << (len(raw) - 1).bit_length(), []).append((word, raw))
        for leaves, group in by_size.items():
            at_once = max(1, _TREE_CELLS // leaves)
            for i in range(0, len(group), at_once):
                part = group[i:i + at_once]
                out.update(zip([w for w, _ in part], self._merge([raw for _, raw in part], leaves)))
        return out

    # -- texts -----------------------------------------------------------------

    def _look_up(self, pieces: list[str], lead: str, known: dict[str, bytes]) -> list[bytes]:
        """Packed ids of ``lead`` + piece for each piece, merging those not yet known."""
        found = list(map(known.get, pieces))
        if None in found:
            new = {piece for piece, ids in zip(pieces, found) if ids is None}
            single = [piece for piece in new if piece.isalpha()]
            split = {piece: _WORDS.findall(lead + piece) for piece in new.difference(single)}
            merged = self._merge_all({lead + piece for piece in single}.union(*split.values()))
            learnt = {piece: merged[lead + piece] for piece in single}
            learnt |= {piece: b"".join([merged[word] for word in words]) for piece, words in split.items()}
            found = [learnt[piece] if ids is None else ids for piece, ids in zip(pieces, found)]
            if len(known) > KNOWN_PIECES:
                known.clear()
            known |= learnt
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text, special tokens written in a text included."""
        if self._special is not None and any(self._special.search(t) for t in texts):
            return [self._encode_special(t) for t in texts]
        heads, tails, sizes = [], [], []
        for text in texts:
            if _TANGLED_SPACE.search(text):
                words = _WORDS.findall(text)
                heads.append(words)
                sizes.append(0)
            else:
                head, *tail = text.split(" ")
                heads.append([head])
                tails += tail
                sizes.append(len(tail))
        first = iter(self._look_up([p for head in heads for p in head], "", self._known))
        rest = iter(self._look_up(tails, " ", self._spaced))
        return [b"".join([*islice(first, len(head)), *islice(rest, size)]) for head, size in zip(heads, sizes)]

    def _encode_special(self, text: str) -> bytes:
        out, at = [], 0
        for found in self._special.finditer(text):
            out += [text[at:found.start()], found[0]]
            at = found.end()
        out.append(text[at:])
        plain = iter(self.encode(out[::2]))
        return b"".join(next(plain) if i % 2 == 0 else self.special[part].to_bytes(4, "little") for i, part in enumerate(out))

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are not UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, "<u4")
        size = self._token_size[ids]
        stop = np.cumsum(size)
        if not len(ids):
            return ""
        at = np.repeat(self._token_start[ids] - (stop - size), size) + np.arange(stop[-1])
        return self._token_bytes[at].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> BytePairModel:
    return BytePairModel(path)


def _groups(column: pa.Array, size_limit: int = 2_000_000) -> Iterator[list]:
    """The values of a text or binary column, some megabytes at a time."""
    group, size = [], 0
    for text in column:
        text = text.as_py()
        group.append(text)
        size += len(text)
        if size >= size_limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode(text: Column, tokenizer: str) -> Column:
    """Packed token ids (binary) of whole texts. A null or empty text has no tokens.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor can read.
    """
    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        model = load(tokenizer)
        return pa.concat_arrays([pa.array([], pa.binary()), *[pa.array(model.encode(group), pa.binary()) for group in _groups(column)]])

    return packed(F.coalesce(text, F.lit("")))


def decode(packed: Column, tokenizer: str) -> Column:
    """The texts that packed token ids stand for; null gives an empty text."""
    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        model = load(tokenizer)
        return pa.concat_arrays([pa.array([], pa.string()), *[pa.array(map(model.decode, group), pa.string()) for group in _groups(column)]])

    return texts(F.coalesce(packed, F.lit(b"")))


def token_count(packed: Column) -> Column:
    return (F.octet_length(packed) / 4).cast("long")
