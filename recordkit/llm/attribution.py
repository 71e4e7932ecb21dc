"""Token counts by line of a document, from one encoding of the whole document."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.llm.bpe import codec_of


def tokens_by_section(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Number of tokens per section; both are given by where they end in the same line of bytes.

    A token that crosses a border goes, by ``rule``, to the section of its first byte ("start") or to
    the one that holds most of its bytes, the earlier of equals ("most").
    """
    starts = np.concatenate([[0], token_ends[:-1]])[: len(token_ends)]
    owner = np.searchsorted(section_ends, starts, side="right")
    if rule == "most":
        last = np.searchsorted(section_ends, token_ends, side="left")
        for i in np.flatnonzero(last > owner).tolist():
            inner = np.clip(section_ends[owner[i] : last[i]], starts[i], token_ends[i])
            owner[i] += int(np.argmax(np.diff([starts[i], *inner, token_ends[i]])))
    elif rule != "start":
        raise ValueError(f"unknown rule: {rule}")
    return np.bincount(owner, minlength=len(section_ends))


def line_tokens(docs: DataFrame, vocabulary_path: str, rule: str = "start") -> DataFrame:
    """Count the tokens of every line of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The whole text is encoded once
    and each token is given to a line by ``rule`` (see :func:`tokens_by_section`), so a document's
    lines add up to its tokens. Returns ``doc_id``, ``line`` (from 0), ``start`` and ``end`` (character
    positions; the line break belongs to the line it ends) and ``n_tokens``. A null or empty text has
    one empty line without tokens; repeated rows stay.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_text(encoding="utf-8"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_of(vocabulary.value)
        for batch in batches:
            parts = []
            for text, ids in zip(batch["text"], codec.encode(batch["text"])):
                lines = text.split("\n")
                lines = [line + "\n" for line in lines[:-1]] + lines[-1:]
                ends = np.cumsum([len(line) for line in lines])
                byte_ends = ends if text.isascii() else np.cumsum([len(line.encode("utf-8", "replace")) for line in lines])
                parts.append((ends, tokens_by_section(np.cumsum(codec.lengths[ids]), byte_ends, rule)))
            sizes = [len(ends) for ends, _ in parts]
            ids = batch["doc_id"].astype("Int64").repeat(sizes).array
            yield pd.DataFrame({
                "doc_id": ids,
                "line": np.concatenate([np.arange(n) for n in sizes] or [[]]).astype(np.int32),
                "start": np.concatenate([np.concatenate([[0], ends[:-1]]) for ends, _ in parts] or [[]]).astype(np.int64),
                "end": np.concatenate([ends for ends, _ in parts] or [[]]).astype(np.int64),
                "n_tokens": np.concatenate([n[: len(ends)] for ends, n in parts] or [[]]).astype(np.int64),
            })

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(count, "doc_id long, line int, start long, end long, n_tokens long")
