"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(text: Column) -> Column:
    """Capitalise every run of letters. `initcap` only splits on spaces, so it would miss the 'W' in 'E-Wallet'."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    capitalised = F.transform(
        tokens,
        lambda token: F.concat(
            F.upper(token.substr(1, 1)), F.lower(F.substr(token, F.lit(2)))
        ),
    )
    return F.array_join(capitalised, "")


def most_frequent_label(label_col: str, count_col: str) -> Column:
    """Aggregate label counts to the mode, or 'unknown' if there is none. Ties go to the first in code point order."""
    sort_key = F.when(
        F.col(label_col).isNotNull(), F.struct(-F.col(count_col), label_col)
    )
    return F.coalesce(F.min(sort_key)[label_col], F.lit("unknown"))
