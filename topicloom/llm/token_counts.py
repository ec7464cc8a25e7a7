"""Count tokens and truncate text to token budgets using per-prefix token counts."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from topicloom.errors import require
from topicloom.llm.batches import map_text_chunks
from topicloom.llm.documents import expand_struct
from topicloom.llm.prefix_counts import PrefixCounter

TOKENIZER_DIR = "TOKENIZER_DIR"
FIELDS = [("n_tokens", pa.int64()), ("fitting_chars", pa.list_(pa.int64()))]
TABLE_FIELD = ("prefix_tokens", pa.list_(pa.int32()))


def tokenizer_path(file_name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR)
    require(
        bool(directory), f"set {TOKENIZER_DIR} to the folder that holds {file_name}"
    )
    return Path(directory, file_name)


def _count_batch_tokens(
    texts: pa.Array,
    counter: PrefixCounter,
    budgets: Sequence[int],
    result: pa.StructType,
) -> pa.Array:
    rows = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        prefix_tokens = counter.table(text.decode(errors="replace"))
        fitting_chars = [
            np.flatnonzero(prefix_tokens <= budget)[-1] for budget in budgets
        ]
        rows.append(
            (prefix_tokens[-1], fitting_chars, prefix_tokens)[: result.num_fields]
        )
    return pa.array(rows, result)


def count_tokens(
    docs: DataFrame,
    model_path: str | Path,
    budgets: Sequence[int] = (),
    keep_table: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``fitting_chars``, the length of the longest prefix within each budget, to ``docs``.

    Counts match SentencePiece without BOS and EOS tokens. Appending a character can lower the count, so the
    longest prefix within a budget of N may extend past the text's first N tokens. With ``keep_table``,
    ``prefix_tokens`` holds the token count of every prefix, starting with the empty one. Store it to apply any
    budget later with :func:`truncate_to_budget`, without a tokenizer. The model file is read on the driver, and
    no shuffle is needed.

    Null and empty texts have no tokens, and long texts are counted in full. Only ``text`` is read, so duplicate
    rows produce duplicate results. Other columns are preserved unless an output column overwrites them. Empty
    input returns no rows.
    """
    require(min(budgets, default=0) >= 0, "budgets must not be negative")
    model_bytes = Path(model_path).read_bytes()
    PrefixCounter(model_bytes).check_model()
    result_type = pa.struct([*FIELDS, TABLE_FIELD] if keep_table else FIELDS)
    count_fn = partial(
        _count_batch_tokens,
        counter=PrefixCounter(model_bytes),
        budgets=budgets,
        result=result_type,
    )
    return expand_struct(
        docs, map_text_chunks(count_fn, from_arrow_type(result_type).simpleString())
    )


def truncate_to_budget(
    text: Column, prefix_tokens: Column, budget: Column | int
) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens, using the stored ``prefix_tokens``."""
    return text.substr(
        F.lit(1),
        F.array_max(
            F.transform(prefix_tokens, lambda n, chars: F.when(n <= budget, chars))
        ),
    )
