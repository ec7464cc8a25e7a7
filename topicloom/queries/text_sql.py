"""DuckDB SQL builders for line parsing and tokenization, shared by the other ``*_sql`` modules."""

from __future__ import annotations


def lowercase_sql(text: str) -> str:
    """Build SQL that lowercases ``text`` using full Unicode case mapping.

    DuckDB maps each character independently, so dotted I and final sigma need special handling.
    """
    dotted_i_expr = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_expr}, '([\p{{Lu}}\p{{Ll}}])Σ($|[^\p{{Lu}}\p{{Ll}}])', '\1ς\2', 'g'))"


def whitespace_tokens_sql(text: str) -> str:
    """Build SQL that lowercases ``text`` and tokenizes it on ASCII whitespace."""
    return rf"regexp_extract_all({lowercase_sql(text)}, '[^ \t\n\v\f\r]+')"


def space_tokens_sql(text: str) -> str:
    """Build SQL that tokenizes ``text`` on spaces, preserving case."""
    return f"regexp_extract_all({text}, '[^ ]+')"


def word_tokens_sql(text: str) -> str:
    """Build SQL that extracts lowercased tokens of two or more letters, numbers or underscores."""
    return rf"regexp_extract_all({lowercase_sql(text)}, '[\p{{L}}\p{{N}}_]{{2,}}')"


def to_utc_sql(timestamp: str) -> str:
    """Build SQL that converts ``timestamp`` to a naive UTC timestamp, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def classify_lines_sql(source: str) -> str:
    """Build SQL that adds ``did``, ``content`` and a rejection ``reason`` (null if valid) to each ``source`` row."""
    return rf"""
        SELECT *,
               CASE WHEN NOT coalesce(regexp_matches(raw_line, '[ \t][^ \t]'), false) THEN 'no_content'
                    WHEN did IS NULL THEN 'bad_id'
                    WHEN did < 0 THEN 'negative_id' END AS reason
        FROM (
            SELECT *,
                   TRY_CAST(regexp_extract(
                       regexp_extract(raw_line, '^[^ \t]*'), '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1
                   ) AS BIGINT) AS did,
                   regexp_replace(raw_line, '^[^ \t]*[ \t]', '') AS content
            FROM {source}
        )
    """
