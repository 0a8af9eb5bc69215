"""Column expressions for normalizing labels and names."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything that Python's ``str.strip`` removes: Unicode whitespace and the four separator control characters.
_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_WORD_AND_SEPARATOR = r"[\p{L}\p{N}]*+[^\p{L}\p{N}]*+"


def clean_label(text: Column | str) -> Column:
    """Lowercase a label and trim leading and trailing spaces. Tabs are preserved."""
    return F.lower(F.trim(text))


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including tabs and Unicode spaces."""
    return F.regexp_replace(
        text, rf"\A{_WHITE_SPACE}++|(?<!{_WHITE_SPACE}){_WHITE_SPACE}++\z", ""
    )


def normalize_name(name: Column) -> Column:
    """Normalize a header such as ``' Click Nb '`` to the column name ``click_nb``."""
    return F.translate(F.lower(strip_white_space(name)), " ", "_")


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, which may come from a file and contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_array(values: Iterable[str]) -> Column:
    """Build a constant string array. Unlike ``lit`` on a list, this sends the values to the JVM in one call."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def title_case(text: Column) -> Column:
    """Uppercase the first character of every alphanumeric run: ``e-mail blast`` becomes ``E-Mail Blast``.

    Spark's ``initcap`` only treats spaces as word boundaries.
    """
    words = F.regexp_extract_all(text, F.lit(_WORD_AND_SEPARATOR), 0)
    return F.array_join(
        F.transform(
            words,
            lambda word: F.concat(
                F.upper(F.left(word, F.lit(1))), F.substr(word, F.lit(2))
            ),
        ),
        "",
    )
