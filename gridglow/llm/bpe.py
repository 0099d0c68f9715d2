"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are pre-tokenized into words, and words are deduplicated within each chunk so that BPE runs
once per distinct word. A short word is stored as a row of tokens plus a contiguous row of merge
ranks, one per adjacent pair. Each step scans for the lowest rank, merges that pair and updates the
two neighboring ranks, vectorized over all words with the same token count. Scanning is quadratic,
so long words use a heap instead.

Null text is treated as empty and produces no tokens; null ids decode to an empty string. Texts and
words are never truncated. Rows are processed independently, so duplicate rows, null ids and empty
tables need no special handling, and other columns are unaffected.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from gridglow.llm.arrays import concat_bytes, sizes_to_offsets
from gridglow.llm.columns import map_chunks

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
SHORT_WORD_LENGTH = 64
NO_MERGE = np.iinfo(np.int32).max

# Byte-level pre-tokenizer regex. L and N are placeholders for the letter and number classes.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)

# Letters and numbers added after Unicode 16, which the tokenizers library treats as symbols.
RECENT_UNICODE_PATTERN = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f"
    "\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003fc3f]"
)


def encode_text(text: Column | str, tokenizer: ByteBpe) -> Column:
    """Encode text as token ids. Special tokens in the text are recognized, but none are added."""
    return map_chunks(tokenizer.encode, text, "ARRAY<INT>")


def decode_ids(ids: Column | str, tokenizer: ByteBpe) -> Column:
    """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
    return map_chunks(tokenizer.decode, ids, "STRING")


def encode_and_decode(text: Column | str, tokenizer: ByteBpe) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` text, using a single Python worker."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["ids", "decoded"]
        )

    return map_chunks(round_trip, text, "ids ARRAY<INT>, decoded STRING")


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` library JSON file.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. Only the driver
    reads the file; the lookup tables are serialized with the tasks.
    """

    def __init__(self, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        _check_supported(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        left, right, self.merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).T
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        # Sentinel id outside the vocabulary: pads both ends of each word and decodes to nothing.
        self.edge = max([*vocab.values(), *self.special.values()]) + 1
        self.pairs = pd.Index(self._pair_keys(left, right))

        alphabet = _byte_alphabet()
        self.byte_ids = np.array([vocab[character] for character in alphabet], np.int32)
        to_bytes = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            i: t.translate(to_bytes).encode("latin-1", "ignore")
            for t, i in vocab.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.edge + 1)], pa.binary()
        )

        longest_first = sorted(self.special, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._recent = re.compile(RECENT_UNICODE_PATTERN)
        self._words = regex.compile(PRETOKENIZER_PATTERN.format(L=r"\p{L}", N=r"\p{N}"))
        unicode16_classes = {
            category: rf"[\p{{{category}}}--{RECENT_UNICODE_PATTERN}]"
            for category in "LN"
        }
        self._words_by_older_tables = regex.compile(
            PRETOKENIZER_PATTERN.format(**unicode16_classes), regex.VERSION1
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = [], [0]
        for text in texts.to_pylist():
            words += self._split(text or "")
            word_offsets.append(len(words))
        word_dict = pa.array(words, pa.string()).dictionary_encode()
        tokens = self._encode_words(word_dict.dictionary).take(word_dict.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(word_offsets), tokens.values
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        ids = sequences.flatten().fill_null(self.edge).to_numpy()
        safe_ids = np.where((ids >= 0) & (ids < self.edge), ids, self.edge)
        data, offsets = concat_bytes(self.spellings.take(safe_ids))
        text_offsets = offsets[
            sizes_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            part.tobytes().decode(errors="replace")
            for part in np.split(data, text_offsets)[1:-1]
        ]
        return pa.array(texts, pa.string())

    def _split(self, text: str) -> list[str]:
        has_recent_unicode = not text.isascii() and self._recent.search(text)
        pattern = self._words_by_older_tables if has_recent_unicode else self._words
        words = []
        for index, part in enumerate(self._specials.split(text)):
            words += [part] if index % 2 else pattern.findall(part)
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = concat_bytes(words)
        # Merged tokens overwrite the start of each word's slice; leftover slots are masked out.
        tokens = self.byte_ids[data]
        lengths = np.diff(offsets)
        is_special = pc.is_in(words, pa.array(self.special, pa.string())).to_numpy(
            False
        )
        counts = np.zeros_like(lengths)
        short_idx = np.flatnonzero((lengths <= SHORT_WORD_LENGTH) & ~is_special)
        for finished_idx, merged_ids in self._merge_short(
            tokens, offsets[short_idx], lengths[short_idx]
        ):
            counts[short_idx[finished_idx]] = merged_ids.shape[1]
            tokens[
                offsets[short_idx[finished_idx], None] + np.arange(merged_ids.shape[1])
            ] = merged_ids
        for i in np.flatnonzero(counts == 0):
            word_tokens = tokens[offsets[i] : offsets[i + 1]]
            merged_ids = (
                [self.special[words[i].as_py()]]
                if is_special[i]
                else self._merge_long(word_tokens)
            )
            counts[i], word_tokens[: len(merged_ids)] = len(merged_ids), merged_ids
        used_mask = np.arange(len(tokens)) < np.repeat(offsets[:-1] + counts, lengths)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(counts).astype(np.int32), tokens[used_mask]
        )

    def _merge_short(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge short words, yielding word indices and a token id matrix per final token count."""
        max_length = lengths.max(initial=0)
        word_idx = np.empty(0, np.int64)
        ids, ranks = (
            np.empty((0, max_length + padding), np.int32) for padding in (2, 1)
        )
        for size in range(max_length, 0, -1):
            new_word_idx = np.flatnonzero(lengths == size)
            new_ids = np.full((len(new_word_idx), size + 2), self.edge, np.int32)
            new_ids[:, 1:-1] = tokens[starts[new_word_idx, None] + np.arange(size)]
            word_idx = np.concatenate([word_idx, new_word_idx])
            ids = np.concatenate([ids, new_ids])
            ranks = np.concatenate(
                [ranks, self._ranks(new_ids[:, :-1], new_ids[:, 1:])]
            )

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(word_idx)), pos]
            can_merge = min_ranks != NO_MERGE
            yield word_idx[~can_merge], ids[~can_merge, 1:-1]

            keep_mask = can_merge[:, None] & (np.arange(size + 2) != pos[:, None])
            ids = ids[keep_mask].reshape(-1, size + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, size)
            word_idx = word_idx[can_merge]
            pos = pos[can_merge]
            rows = np.arange(len(ids))
            ids[rows, pos] = merged_ids = self.merged[min_ranks[can_merge]]
            ranks[rows, pos - 1] = self._ranks(ids[rows, pos - 1], merged_ids)
            ranks[rows, pos] = self._ranks(merged_ids, ids[rows, pos + 1])

    def _merge_long(self, tokens: np.ndarray) -> list[int]:
        padded = np.concatenate([[self.edge], tokens, [self.edge]])
        ids = padded.tolist()
        ranks = self._ranks(padded[:-1], padded[1:]).tolist()
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks))
        while heap[0][0] != NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[right] = (
                int(self.merged[rank]),
                self.edge,
                NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                key = ids[left] * (self.edge + 1) + ids[next_pos[left]]
                ranks[left] = self.pairs.get_loc(key) if key in self.pairs else NO_MERGE
                heapq.heappush(heap, (ranks[left], left))
        return [token_id for token_id in ids if token_id != self.edge]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self.pairs.get_indexer(self._pair_keys(left, right).ravel())
        return (
            np.where(indices < 0, NO_MERGE, indices)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.edge + 1) + right


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused code point from 256."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
