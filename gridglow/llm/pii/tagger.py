"""PII tagging of full texts with a BiLSTM-CRF, using overlapping sliding windows."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from gridglow.llm.arrays import find_runs
from gridglow.llm.pii.network import BiLstmCrf, TrainingConfig
from gridglow.llm.pii.patterns import INDICATOR_PATTERNS, PII_KINDS, Span

TAGS = ("outside", *PII_KINDS)
# The vocabulary is the ASCII characters plus one symbol for all non-ASCII characters.
NON_ASCII_SYMBOL = 128
PADDING_STEP = 64
WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class Tagger:
    """A trained network and its inference settings.

    Texts are decoded in windows of ``window`` characters that overlap by ``overlap``. A span is
    reported if its log-odds against "no span" are at least ``min_lead`` and it matches the
    indicator pattern for its PII kind.
    """

    network: BiLstmCrf
    window: int = 512
    overlap: int = 64
    min_lead: float = 10.0

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[str, Sequence[Span]]],
        config: TrainingConfig = TrainingConfig(),
    ) -> Tagger:
        """Train a tagger on texts and their labelled spans."""
        symbols = [_encode_symbols(" ")]
        tags = [np.zeros(1, np.uint8)]
        for text, spans in examples:
            symbols.append(_encode_symbols(f"{text} "))
            tags.append(np.zeros_like(symbols[-1]))
            for kind, start, end in spans:
                tags[-1][start:end] = TAGS.index(kind)
        sequence = np.concatenate(symbols), np.concatenate(tags)
        return cls(BiLstmCrf.fit(*sequence, _symbol_classes(), len(TAGS), config))

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans of each text in order, independent of the other texts in the batch."""
        # Padding depends only on a window's own length; windows are batched by padded length.
        windows_by_length = defaultdict(list)
        for row, text in enumerate(texts):
            for start in range(
                0, max(len(text) - self.overlap, 1), self.window - self.overlap
            ):
                chunk = text[start : start + self.window]
                length = min(
                    self.window, len(chunk) + PADDING_STEP - len(chunk) % PADDING_STEP
                )
                windows_by_length[length].append((row, start, chunk.ljust(length)))

        candidates: list[list] = [[] for _ in texts]
        for windows in windows_by_length.values():
            for batch_start in range(0, len(windows), WINDOW_BATCH_SIZE):
                rows, offsets, chunks = zip(
                    *windows[batch_start : batch_start + WINDOW_BATCH_SIZE]
                )
                for index, kind, start, end, score in self._decode(chunks):
                    row, offset = rows[index], offsets[index]
                    core_start, core_end = self._core(offset, len(texts[row]))
                    start = max(offset + start, core_start)
                    end = min(offset + end, core_end)
                    if start < end:
                        candidates[row].append((start, end, kind, score))
        return [
            list(self._reconcile(text, sorted(spans)))
            for text, spans in zip(texts, candidates)
        ]

    def _core(self, offset: int, length: int) -> tuple[int, int]:
        """Return the text range where the window at ``offset`` has more context than any other."""
        margin = self.overlap // 2
        end = offset + self.window
        return offset + margin if offset else 0, (
            end - margin if end < length else length
        )

    def _decode(
        self, chunks: Sequence[str]
    ) -> Iterator[tuple[int, str, int, int, float]]:
        """Decode equal-length windows, yielding (window index, kind, start, end, log-odds)."""
        symbols = _encode_symbols("".join(chunks)).reshape(len(chunks), -1)
        tagged_indices, paths, scores = self.network.decode(
            np.ascontiguousarray(symbols.T, np.intp)
        )
        for index, path, score in zip(tagged_indices.tolist(), paths.T, scores.T):
            starts, sizes = find_runs(path)
            for start, end in zip(starts.tolist(), (starts + sizes).tolist()):
                if path[start]:
                    yield index, TAGS[path[start]], start, end, score[
                        start : end + 1
                    ].sum()

    def _reconcile(
        self, text: str, candidates: list[tuple[int, int, str, float]]
    ) -> Iterator[Span]:
        """Merge the partial spans from all windows of a text, then filter the merged spans.

        The highest-scoring window determines a span's kind and whether it is reported.
        """
        clusters: list[list] = []
        for start, end, kind, score in candidates:
            if not clusters or start > clusters[-1][1]:
                clusters.append([start, end, Counter()])
            cluster = clusters[-1]
            cluster[1] = max(cluster[1], end)
            cluster[2][kind] = max(cluster[2][kind], score)
        for start, end, scores_by_kind in clusters:
            [(kind, score)] = scores_by_kind.most_common(1)
            if score >= self.min_lead and INDICATOR_PATTERNS[kind].search(
                text[start:end]
            ):
                yield kind, start, end


def _encode_symbols(text: str) -> np.ndarray:
    return (
        np.frombuffer(text.encode("utf-32-le"), "<u4")
        .clip(0, NON_ASCII_SYMBOL)
        .astype(np.uint8)
    )


def _symbol_classes() -> np.ndarray:
    """Map each symbol to a character class: digit, uppercase, lowercase, whitespace or itself."""
    classes = np.arange(NON_ASCII_SYMBOL + 1)
    for predicate in (str.isdigit, str.isupper, str.islower, str.isspace):
        members = [
            symbol for symbol in range(NON_ASCII_SYMBOL) if predicate(chr(symbol))
        ]
        classes[members] = members[0]
    classes[NON_ASCII_SYMBOL] = ord("a")
    return classes
