"""Column expressions for arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicloom.llm.documents import bind_once

FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
UTF32_BYTES = 4


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans whose ``kind`` is in ``kinds``."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def listing(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them sorted by start."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        merged_starts = F.filter(
            bounds.starts,
            lambda start, i: F.coalesce(start > F.get(bounds.ends, i - 1), F.lit(True)),
        )
        merged_ends = F.filter(
            bounds.ends,
            lambda end, i: F.coalesce(F.get(bounds.starts, i + 1) > end, F.lit(True)),
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return bind_once(
        F.struct(
            F.sort_array(spans.start).alias("starts"),
            F.sort_array(spans.end).alias("ends"),
        ),
        merge_sorted_bounds,
    )


def replace_byte_ranges(
    data: Column, ranges: Column, replacement: bytes = b""
) -> Column:
    """Replace each byte range in ``data`` with ``replacement``. Ranges must be sorted and non-overlapping."""

    def slice_outside_ranges(value: Column) -> Column:
        starts = F.array_prepend(ranges.end, 0)
        ends = F.concat(ranges.start, F.array(F.length(value)))
        return F.zip_with(
            starts, ends, lambda start, end: value.substr(start + 1, end - start)
        )

    # array_join only accepts strings; the casts preserve the underlying bytes.
    joined = F.call_function(
        "array_join",
        bind_once(data, slice_outside_ranges).cast("array<string>"),
        F.lit(replacement).cast("string"),
    )
    return joined.cast("binary")


def redact_spans(
    text: Column, spans: Column, placeholder: str = "[REDACTED]"
) -> Column:
    """Merge the spans and replace each one in ``text`` with ``placeholder``. Null text stays null.

    The text is sliced as UTF-32, because locating a code point in UTF-8 would need a scan from the start for every
    span. A space is prepended so that a leading U+FEFF is not read as a byte order mark.
    """

    def to_byte_range(span: Column) -> Column:
        return F.struct(
            *(
                ((span[field] + 1) * UTF32_BYTES).alias(field)
                for field in ("start", "end")
            )
        )

    data = F.encode(F.concat(F.lit(" "), F.make_valid_utf8(text)), "UTF-32")
    masked = bind_once(
        F.transform(merge_spans(spans), to_byte_range),
        lambda ranges: replace_byte_ranges(
            data, ranges, placeholder.encode("utf-32-be")
        ),
    )
    has_spans = text.isNotNull() & (F.size(spans) > 0)
    return F.when(has_spans, F.substr(F.decode(masked, "UTF-32"), F.lit(2))).otherwise(
        text
    )
