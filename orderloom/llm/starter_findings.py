"""Synthetic labelled findings to bootstrap a secret scanner until reviewed findings are available.

Every value is randomly generated in a publicly documented format. None is a real credential.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    get,
    lit,
    pmod,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from orderloom.llm.secrets import DICTIONARY

HEX = string.digits + "abcdef"
BASE36 = string.digits + string.ascii_uppercase
BASE62 = string.digits + string.ascii_letters
BASE64 = BASE62 + "+/"
SYLLABLES = (
    "an",
    "ble",
    "con",
    "de",
    "en",
    "er",
    "ing",
    "keit",
    "la",
    "ment",
    "nd",
    "que",
    "sch",
    "st",
    "th",
    "tion",
)
CAMEL_WORDS = tuple(word.title() for word in DICTIONARY)
SNAKE_WORDS = tuple(f"_{word}" for word in DICTIONARY)

# Text that can precede a value.
SECRET_CONTEXTS = (
    "password=",
    'password = "',
    "passwd: ",
    "DB_PASSWORD=",
    'token = "',
    "token: ",
    "access_token=",
    '"apiKey": "',
    "api_key = '",
    "client_secret=",
    "secret_access_key = ",
    "Authorization: Bearer ",
    "the password is ",
)
HARMLESS_CONTEXTS = (
    "commit ",
    "sha256: ",
    "md5=",
    'checksum = "',
    '"etag": "',
    "request_id=",
    "uuid: ",
    "the hash is ",
)
SETTING_CONTEXTS = (
    "name=",
    'title = "',
    "type: ",
    "class=",
    "note: ",
    "host = '",
    "version: ",
)
PROSE_CONTEXTS = ("", " ", "and the ", "see also ", "as in ", "with\n")
TRAILING_CONTEXTS = ("", '"', "\n", " and so on", "', next", " in the end.")
PATHS = (
    "",
    "web",
    "src/main.py",
    "config/production.yml",
    ".env",
    "docs/guide.md",
    "tests/fixtures/user.json",
)


class FindingTemplate(NamedTuple):
    """Template for a finding whose value is one of `prefixes` followed by `fewest` to `most` random `units`."""

    is_secret: bool
    contexts: Sequence[str]
    units: Sequence[str]
    fewest: int
    most: int
    prefixes: Sequence[str] = ("",)
    paths: Sequence[str] = PATHS


FINDING_TEMPLATES = (
    FindingTemplate(
        True,
        PROSE_CONTEXTS + SECRET_CONTEXTS + ("access_key_id = ",),
        BASE36,
        16,
        16,
        ("AKIA", "ASIA"),
    ),
    FindingTemplate(
        True, PROSE_CONTEXTS, string.ascii_uppercase + "27", 16, 16, ("AKIA", "ASIA")
    ),
    FindingTemplate(
        True,
        PROSE_CONTEXTS + SECRET_CONTEXTS,
        BASE62,
        24,
        48,
        ("AIza", "ghp_", "glpat-", "sk_live_", "sk-", "xoxb-", "hf_"),
    ),
    FindingTemplate(
        True,
        PROSE_CONTEXTS + SECRET_CONTEXTS,
        BASE64,
        90,
        200,
        ("eyJ", "-----BEGIN PRIVATE KEY-----\n"),
    ),
    FindingTemplate(True, SECRET_CONTEXTS, HEX, 12, 24),
    FindingTemplate(True, SECRET_CONTEXTS, HEX, 24, 64),
    FindingTemplate(True, SECRET_CONTEXTS, BASE64, 16, 64),
    FindingTemplate(True, SECRET_CONTEXTS, BASE62 + "!#$%*@_", 8, 20),
    FindingTemplate(
        True,
        SECRET_CONTEXTS,
        SYLLABLES + ("1", "42", "2019", "!"),
        3,
        6,
        ("Sun7", "hunter2", "P@ss"),
        PATHS[:5],
    ),
    FindingTemplate(False, HARMLESS_CONTEXTS + PROSE_CONTEXTS, HEX, 16, 64),
    FindingTemplate(
        False, HARMLESS_CONTEXTS + PROSE_CONTEXTS + SETTING_CONTEXTS, HEX + "--", 36, 36
    ),
    FindingTemplate(
        False, HARMLESS_CONTEXTS + SETTING_CONTEXTS + PROSE_CONTEXTS, BASE64, 16, 120
    ),
    FindingTemplate(
        False,
        HARMLESS_CONTEXTS + SETTING_CONTEXTS + PROSE_CONTEXTS,
        string.digits,
        10,
        20,
    ),
    FindingTemplate(
        False, SETTING_CONTEXTS + PROSE_CONTEXTS + SECRET_CONTEXTS, SYLLABLES, 3, 12
    ),
    FindingTemplate(
        False, PROSE_CONTEXTS, tuple(syllable.upper() for syllable in SYLLABLES), 6, 14
    ),
    FindingTemplate(
        False,
        PROSE_CONTEXTS + SETTING_CONTEXTS,
        SYLLABLES + CAMEL_WORDS[:8] + ("-", "/", "2024"),
        6,
        12,
    ),
    FindingTemplate(
        False,
        SECRET_CONTEXTS + SETTING_CONTEXTS + PROSE_CONTEXTS,
        CAMEL_WORDS,
        2,
        5,
        ("", "get", "self.", "os."),
    ),
    FindingTemplate(
        False,
        SECRET_CONTEXTS + PROSE_CONTEXTS,
        SNAKE_WORDS,
        2,
        4,
        ("your", "<my", "${env", "sk_live_your", "ghp_example"),
    ),
    FindingTemplate(
        False,
        SECRET_CONTEXTS + PROSE_CONTEXTS,
        tuple(word.upper() for word in SNAKE_WORDS),
        1,
        4,
        ("$APP", "[REDACTED]"),
    ),
    FindingTemplate(
        False,
        SECRET_CONTEXTS + PROSE_CONTEXTS,
        ("xxxx", "XXXX"),
        2,
        10,
        ("", "AKIA", "ghp_", "sk-", "****", "0000"),
    ),
    FindingTemplate(
        False,
        SECRET_CONTEXTS + PROSE_CONTEXTS,
        BASE36,
        9,
        9,
        ("AKIAEXAMPLE", "dummy", "fake_key_"),
    ),
    FindingTemplate(
        False,
        SECRET_CONTEXTS,
        ("123", "abc", "1", "foo"),
        1,
        3,
        ("test", "pass", "secret"),
        PATHS[5:],
    ),
)


def generate_starter_findings(
    spark: SparkSession, rows_per_template: int = 200
) -> DataFrame:
    """Generate deterministic rows of `value`, `before`, `after`, `path` and `is_secret`."""

    def to_array(choices: Sequence[str]) -> Column:
        return split(lit("\t".join(choices)), "\t")

    def hash_index(size: Column, *salt: Column) -> Column:
        return pmod(xxhash64("id", *salt), size).cast("int")

    def sample_element(choices: Column, *salt: Column) -> Column:
        return get(choices, hash_index(F.size(choices), *salt))

    def to_struct(template: FindingTemplate) -> Column:
        fields = template._asdict().items()
        return struct(
            *(
                (lit if isinstance(value, int) else to_array)(value).alias(name)
                for name, value in fields
            )
        )

    template = get(
        array(*map(to_struct, FINDING_TEMPLATES)),
        (col("id") % len(FINDING_TEMPLATES)).cast("int"),
    )
    df = spark.range(
        rows_per_template * len(FINDING_TEMPLATES), numPartitions=1
    ).select("id", template.alias("recipe"))
    size = col("fewest") + hash_index(col("most") - col("fewest") + 1, lit("size"))
    body = array_join(
        transform(sequence(lit(1), size), lambda i: sample_element(col("units"), i)), ""
    )
    return df.select("id", "recipe.*").select(
        concat(sample_element(col("prefixes"), lit("prefix")), body).alias("value"),
        sample_element(col("contexts"), lit("before")).alias("before"),
        sample_element(to_array(TRAILING_CONTEXTS), lit("after")).alias("after"),
        sample_element(col("paths"), lit("path")).alias("path"),
        "is_secret",
    )
