"""Tokenize text and build templates by replacing numbers, names and units with typed placeholders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER, NAME, UNIT = PLACEHOLDERS = ("<number>", "<name>", "<unit>")

# English cardinal numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of time, length, mass, volume, money and proportion with a regular "-s" plural.
_REGULAR_UNITS = """
    second minute hour day week month year
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    milligram gram kilogram ounce pound ton tonne
    milliliter millilitre liter litre cup pint quart gallon
    cent dollar euro rupee peso degree
""".split()
# Irregular units, abbreviations and symbols.
_OTHER_UNITS = """
    inch inches foot feet yen percent sec min hr hrs mm cm km ft yd mph kph mg kg oz lb lbs ml % $ € £ ¥
""".split()
UNITS = [*_REGULAR_UNITS, *(f"{unit}s" for unit in _REGULAR_UNITS), *_OTHER_UNITS]
# English words that are capitalized because they start a sentence or an instruction, not because they are names.
SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute did do does during each every find for from given
    he her his how if in is it its let of on she so solve suppose that the their then there these they this to
    was we what when where which while who why will with you
""".split()

# Chinese and Japanese are written without spaces, so each of their characters is a token.
_CJK_RANGE = r"\u3040-\u9fff"
_LETTER_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGE}]]"
_PLAIN_TOKEN_PATTERN = rf"[a-z]++{_LETTER_PATTERN}*+|{_LETTER_PATTERN}++|[0-9]++(?:[.,:/][0-9]++){{0,6}}|[%$€£¥{_CJK_RANGE}]"
_CAPITALIZED_PATTERN = r"\p{Lu}\p{Ll}"
_NAME_PART_PATTERN = rf"(?!(?:{'|'.join(word.capitalize() for word in SENTENCE_STARTERS)})(?!{_LETTER_PATTERN})){_CAPITALIZED_PATTERN}{_LETTER_PATTERN}*+"
_FULL_NAME_PATTERN = rf"(?={_CAPITALIZED_PATTERN}{_LETTER_PATTERN}*+ \p{{Lu}}){_NAME_PART_PATTERN}(?: {_NAME_PART_PATTERN}){{1,2}}"


def tokenize_uncased(text: Column) -> Column:
    """Split text into lowercase words, numbers and unit symbols, ignoring punctuation and whitespace."""
    return F.regexp_extract_all(F.lower(text), F.lit(_PLAIN_TOKEN_PATTERN), 0)


def tokenize_cased(text: Column) -> Column:
    """Tokenize like `tokenize_uncased`, but preserve case and treat a name of up to three words as one token."""
    return F.regexp_extract_all(
        text, F.lit(f"{_FULL_NAME_PATTERN}|{_PLAIN_TOKEN_PATTERN}"), 0
    )


def to_template(tokens: Column) -> Column:
    """Replace each token from `tokenize_cased` with its placeholder, or lowercase it if none applies."""

    def normalize_token(token: Column, lowercased: Column) -> Column:
        return (
            F.when(
                ((token >= "0") & (token < ":")) | lowercased.isin(NUMBER_WORDS), NUMBER
            )
            .when(lowercased.isin(UNITS), UNIT)
            .when(
                (token != lowercased)
                & ~lowercased.isin(SENTENCE_STARTERS)
                & token.rlike(f"^{_CAPITALIZED_PATTERN}"),
                NAME,
            )
            .otherwise(lowercased)
        )

    return F.zip_with(
        tokens, F.transform(tokens, lambda token: F.lower(token)), normalize_token
    )
