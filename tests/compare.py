"""Compare results regardless of row order, with a tolerance for floating-point columns."""

import numpy as np
import pyarrow as pa


def collect_rows(table):
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def assert_same_rows(df, expected, rtol=1e-9, atol=1e-12):
    """Assert that a DataFrame's rows match the expected tuples, ignoring order."""
    actual = df.toArrow()
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    expected = pa.Table.from_pylist(records, actual.schema)
    assert len(actual) == len(expected)
    actual_columns, expected_columns = (
        zip(*sorted(collect_rows(table), key=_sort_key)) for table in (actual, expected)
    )
    for field, actual_values, expected_values in zip(
        actual.schema, actual_columns, expected_columns
    ):
        if pa.types.is_floating(field.type):
            assert [value is None for value in actual_values] == [
                value is None for value in expected_values
            ], field.name
            actual_values, expected_values = (
                [value or 0.0 for value in values]
                for values in (actual_values, expected_values)
            )
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol,
                atol,
                equal_nan=False,
                err_msg=field.name,
            )
        else:
            assert [
                pair
                for pair in zip(actual_values, expected_values)
                if pair[0] != pair[1]
            ][:5] == [], field.name


def assert_columns(df, expected_schema):
    """Assert that column names, order and types match a schema string of the form ``name type, name type``."""
    assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == expected_schema


def collect_term_topic_counts(model):
    """Collect a model's counts into an array of shape (terms, topics)."""
    return np.array(
        [counts for _, counts in sorted(collect_rows(model.topics.frame()))]
    )


def assert_same_model(actual, expected):
    """Assert that settings, vocabulary, term counts and documents (if the expected model has them) match."""
    assert actual.settings == expected.settings
    assert sorted(collect_rows(actual.vocabulary)) == sorted(
        collect_rows(expected.vocabulary)
    )
    np.testing.assert_allclose(
        collect_term_topic_counts(actual),
        collect_term_topic_counts(expected),
        rtol=1e-7,
        atol=1e-10,
    )
    if expected.documents is not None:
        actual_rows, expected_rows = (
            sorted(collect_rows(model.documents)) for model in (actual, expected)
        )
        assert [row[:-1] for row in actual_rows] == [row[:-1] for row in expected_rows]
        np.testing.assert_allclose(
            [row[-1] for row in actual_rows],
            [row[-1] for row in expected_rows],
            1e-7,
            1e-10,
        )


def read_output_lines(output_dir):
    """Read all lines from the Spark part files in a local directory."""
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text("utf-8").split("\n")[:-1]
    ]
