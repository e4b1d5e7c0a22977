"""Detect and redact credentials using only Spark SQL functions.

A permissive regex finds candidates. A random forest, trained on labelled findings and compiled to a SQL
expression, removes the false positives: checksums, identifiers, placeholders and long words. Each text is
processed within its own row, so a scan needs no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from orderloom.llm.sampling import bounded_sample
from orderloom.sources.scratch import materialize, scratch_scope

# Key prefixes used by well-known services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "xoxp-",
    "hf_",
    "npm_",
    "eyJ",
    "-----BEGIN",
)
# Keywords that indicate a credential, a harmless hash or id, and a placeholder, respectively.
SECRET_WORDS = (
    "pass(?:word|wd|phrase)?",
    "pwd",
    "secret",
    "token",
    "key",
    "credentials?",
    "auth",
    "bearer",
)
HARMLESS_WORDS = (
    "commit",
    "sha[0-9]*",
    "md5",
    "checksum",
    "digest",
    "hash",
    "etag",
    "(?:uu|gu)?id",
    "revision",
)
EXAMPLE_WORDS = (
    "example",
    "sample",
    "dummy",
    "fake",
    "placeholder",
    "redacted",
    "changeme",
    "your",
    "xxxx",
)
# Path components that suggest example values and real configuration, respectively.
EXAMPLE_PATHS = (
    "tests?",
    "specs?",
    "docs?",
    "examples?",
    "samples?",
    "fixtures?",
    "mocks?",
    "readme",
)
SETTINGS_PATHS = (
    "env",
    "config",
    "settings",
    "credentials",
    "secrets?",
    "deploy",
    "prod(?:uction)?",
)
# Common words in identifiers and placeholders.
DICTIONARY = (
    "access",
    "account",
    "admin",
    "api",
    "application",
    "auth",
    "base",
    "buffer",
    "build",
    "cache",
    "change",
    "class",
    "client",
    "code",
    "config",
    "connection",
    "content",
    "context",
    "count",
    "create",
    "data",
    "default",
    "delete",
    "dummy",
    "env",
    "error",
    "event",
    "example",
    "factory",
    "false",
    "field",
    "file",
    "format",
    "get",
    "handler",
    "here",
    "host",
    "index",
    "input",
    "insert",
    "item",
    "key",
    "list",
    "load",
    "local",
    "manager",
    "max",
    "message",
    "name",
    "none",
    "null",
    "number",
    "object",
    "option",
    "output",
    "password",
    "path",
    "placeholder",
    "process",
    "read",
    "redacted",
    "replace",
    "request",
    "required",
    "response",
    "sample",
    "secret",
    "server",
    "service",
    "session",
    "set",
    "size",
    "source",
    "string",
    "system",
    "test",
    "time",
    "token",
    "true",
    "type",
    "update",
    "user",
    "value",
    "version",
    "with",
    "write",
    "your",
)

# A candidate is a value after ':' or '=', a private key block, or a long token that is not a plain word.
_ASSIGNMENT_PREFIX = r"""[:=][ \t]{0,3}+["'`]?+"""
_SECRET_NAME = f"(?i:{'|'.join(SECRET_WORDS)})"
# An '=' after a credential name is an assignment, not Base64 padding.
_PADDING = f"=(?<!{_SECRET_NAME}=)=?+"
_ASSIGNED_VALUE = (
    _ASSIGNMENT_PREFIX + rf"""(?!//|-----)[^\s"'`,;:=&]{{6,}}(?:{_PADDING})?(?<![.)])"""
)
_KEY_BEGIN, _KEY_END = (
    f"-----{marker} [A-Z ]{{0,20}}PRIVATE KEY-----" for marker in ("BEGIN", "END")
)
_KEY_BLOCK = f"{_KEY_BEGIN}(?:[^-]++|(?!{_KEY_BEGIN}|{_KEY_END})-)*+{_KEY_END}"
_UNTERMINATED_KEY = (
    _KEY_BEGIN + r"(?:(?:Proc-Type|DEK-Info): [\w,-]*+|[A-Za-z0-9+/=\s\\])*+"
)
_LONG_TOKEN = r"(?<![\w+/-])(?=[\w+/-]{16})(?![A-Z]?+[a-z]++(?![\w+/-]))[\w+/-]++"
_DOTTED_PARTS_AND_PADDING = rf"""(?:\.[\w-]{{10,}}+){{0,4}}(?:{_PADDING}(?![\w"']))?"""
_SUBCANDIDATE = (
    f"{_ASSIGNED_VALUE}|{_UNTERMINATED_KEY}|{_LONG_TOKEN}{_DOTTED_PARTS_AND_PADDING}"
)
# A quoted string is a single value. Quoted prose and lists of settings qualify only after a credential name.
_ONE_VALUE = (
    rf"""(?:(?<={_SECRET_NAME}(?: is)?\W{{1,6}})(?![,)]*+\s)|(?=[^\s"'`:=]++["'`]))"""
)
_TO_CLOSING_QUOTE = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]|\\.){{6,}}+(?={quote})" for quote in "\"'`"
)
# Don't treat the opening quote of the next credential's value as a closing quote.
_QUOTED_VALUE = rf"""{_ASSIGNMENT_PREFIX}(?<=["'`])(?!-----){_ONE_VALUE}(?:{_TO_CLOSING_QUOTE})(?<!{_SECRET_NAME} ?[:=][ \t]{{0,3}})"""
CANDIDATE = f"{_QUOTED_VALUE}|{_KEY_BLOCK}|{_SUBCANDIDATE}"

CONTEXT_CHARS = 40
REDACTION = "[REDACTED]"


def extract_features(finding: Column) -> list[Column]:
    """Build model features from a struct of `value`, the text `before` and `after` it, and the document `path`."""
    value, before, after, path = (
        coalesce(finding[name], lit(""))
        for name in ("value", "before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))

    def char_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def keyword_pattern(words: Sequence[str]) -> str:
        return rf"(?:(?<!\p{{L}})|(?<=[a-z])(?=[A-Z]))(?i:{'|'.join(words)})(?!\p{{L}})"

    char_features = [
        length,
        char_ratio("[0-9]"),
        char_ratio("[A-Z]"),
        char_ratio("[^0-9A-Za-z]"),
        char_ratio("(?i)[aeiou]"),
    ]
    transition_features = [
        match_rate("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        match_rate("[a-z](?=[A-Z])"),
        match_rate("(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z]{2})"),
        match_rate(r"(.)(?=\1)"),
    ]
    word_features = [
        char_ratio(f"(?i){'|'.join(DICTIONARY)}"),
        value.rlike(f"(?i){'|'.join(EXAMPLE_WORDS)}"),
        value.rlike(f"^(?:{'|'.join(KEY_PREFIXES)})"),
    ]
    context_features = [
        before.rlike(keyword_pattern(SECRET_WORDS) + r"(?: is)?\W{0,6}$"),
        before.rlike(keyword_pattern(HARMLESS_WORDS) + r"(?: is)?\W{0,6}$"),
        before.rlike(_ASSIGNMENT_PREFIX + "$"),
        concat_ws(" ", before, after).rlike(keyword_pattern(EXAMPLE_WORDS)),
    ]
    path_features = [
        path.rlike(keyword_pattern(EXAMPLE_PATHS)),
        path.rlike(keyword_pattern(SETTINGS_PATHS)),
    ]
    return [
        feature.cast("double")
        for feature in (
            *char_features,
            *transition_features,
            *word_features,
            *context_features,
            *path_features,
        )
    ]


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets. `forest` is a SQL expression mapping the feature array `f` to a probability."""

    forest: str
    threshold: float = 0.5

    def score(self, findings_df: DataFrame) -> DataFrame:
        """Add or replace the `probability` that each row of `value`, `before`, `after` and `path` is a secret."""
        finding = struct("value", "before", "after", "path")
        features_df = findings_df.withColumn(
            "probability", array(array(*extract_features(finding)))
        )
        return features_df.withColumn(
            "probability", expr(f"transform(probability, f -> {self.forest})[0]")
        )

    def scan(
        self,
        docs_df: DataFrame,
        text_column: str = "text",
        path_column: str | None = None,
    ) -> DataFrame:
        """Return one row per candidate: `doc_id`, `start` (0-based character offset), `value`, `before`, `after`,
        `path`, `probability` and `is_secret`. After manual review of `is_secret`, the rows can be used for training.

        A quoted value or key block is a single candidate, scored as the maximum over itself and its subcandidates.
        Null and empty texts have no candidates. Duplicate input rows produce duplicate candidates.
        """
        scored_df = self._scored(docs_df, text_column, path_column)
        lengths = transform(
            "candidates",
            lambda candidate: F.length(concat(candidate.gap, candidate.value)),
        )
        df = scored_df.select(
            "row.doc_id",
            "candidates",
            "probabilities",
            _prefix_sums(lengths).alias("ends"),
        )
        # An inner explode would make the optimizer run the whole scan a second time, as a filter.
        exploded_df = df.select(
            "doc_id", inline_outer(arrays_zip("candidates", "probabilities", "ends"))
        )
        return exploded_df.filter(col("candidates").isNotNull()).select(
            "doc_id",
            (col("ends") - F.length("candidates.value")).cast("long").alias("start"),
            *(f"candidates.{name}" for name in ("value", "before", "after", "path")),
            col("probabilities").alias("probability"),
            (col("probabilities") >= self.threshold).alias("is_secret"),
        )

    def redact(
        self,
        docs_df: DataFrame,
        text_column: str = "text",
        path_column: str | None = None,
    ) -> DataFrame:
        """Replace each secret in the text with `REDACTION`, preserving all rows and columns. Null text stays null."""

        def redact_segment(candidate: Column, probability: Column) -> Column:
            return concat(
                candidate.gap,
                when(probability >= self.threshold, REDACTION).otherwise(
                    candidate.value
                ),
            )

        segments = zip_with("candidates", "probabilities", redact_segment)
        redacted = concat(array_join(segments, ""), element_at("gaps", -1))
        columns = (
            (redacted if name == text_column else col("row")[name]).alias(name)
            for name in docs_df.columns
        )
        return self._scored(docs_df, text_column, path_column).select(*columns)

    def _scored(
        self, docs_df: DataFrame, text_column: str, path_column: str | None
    ) -> DataFrame:
        """Return each input `row` with its `candidates`, their `probabilities` and the unmatched text (`gaps`)."""
        path = (col(path_column) if path_column else lit(None)).cast("string")
        matches = regexp_extract_all(text_column, lit(CANDIDATE), 0)
        df = docs_df.select(
            struct("*").alias("row"), path.alias("path"), matches.alias("matches")
        )
        text = col("row")[text_column]
        df = df.withColumn(
            "gaps",
            when(size("matches") > 0, F.split(text, CANDIDATE)).otherwise(array(text)),
        )
        df = df.withColumn("candidates", _build_candidates(col("matches"), col("gaps")))

        def featurize(match: Column, candidate: Column) -> Column:
            return transform(
                _with_subcandidates(match, candidate),
                lambda finding: array(*extract_features(finding)),
            )

        df = df.withColumn("features", zip_with("matches", "candidates", featurize))
        max_probability_sql = f"array_max(transform(findings, f -> {self.forest}))"
        return df.withColumn(
            "probabilities",
            expr(f"transform(features, findings -> {max_probability_sql})"),
        )


def _with_subcandidates(match: Column, candidate: Column) -> Column:
    """Return a candidate and its subcandidates.

    Each is scored separately so that harmless text in the same quoted string cannot mask a secret.
    """
    submatches = regexp_extract_all(match, lit(_SUBCANDIDATE), 0)
    subcandidates = _build_candidates(
        submatches,
        F.split(match, _SUBCANDIDATE),
        candidate.before_match,
        candidate.after,
    )
    return when(submatches == array(match), array(candidate)).otherwise(
        array_prepend(subcandidates, candidate)
    )


def _build_candidates(
    matches: Column, gaps: Column, earlier: Column | str = "", later: Column | str = ""
) -> Column:
    """Build a struct per match with the preceding `gap`, its `value`, its `before` and `after` context and `path`.

    `earlier` is the text before the first gap, and `later` the text after the last.
    """

    def build_candidate(entry: Column) -> Column:
        prefix = regexp_extract(entry.match, f"^(?:{_ASSIGNMENT_PREFIX})?", 0)
        return struct(
            concat(entry.gap, prefix).alias("gap"),
            regexp_replace(entry.match, f"^{_ASSIGNMENT_PREFIX}", "").alias("value"),
            entry.before.alias("before_match"),
            _last_chars(entry.before, prefix).alias("before"),
            entry.after.alias("after"),
            "path",
        )

    before = _build_context_windows(
        zip_with(array_prepend(matches, earlier), gaps, _last_chars), backwards=True
    )
    after = _build_context_windows(
        zip_with(gaps, array_append(matches, later), _first_chars), backwards=False
    )
    entries = arrays_zip(
        matches.alias("match"),
        F.slice(gaps, 1, size(matches)).alias("gap"),
        F.slice(before, 1, size(matches)).alias("before"),
        F.slice(after, 2, size(matches)).alias("after"),
    )
    return when(size(matches) > 0, transform(entries, build_candidate)).otherwise(
        array()
    )


def _last_chars(earlier: Column, later: Column) -> Column:
    return substring(concat_ws("", earlier, later), -CONTEXT_CHARS, CONTEXT_CHARS)


def _first_chars(earlier: Column, later: Column) -> Column:
    return substring(concat_ws("", earlier, later), 1, CONTEXT_CHARS)


def _build_context_windows(segments: Column, backwards: bool) -> Column:
    """Extend each text segment to `CONTEXT_CHARS` using its neighbours on one side, doubling the stride each pass.

    Slicing by offset would rescan the text from the start for every window.
    """

    def extend_windows(windows: Column, stride: Column) -> Column:
        if backwards:
            return transform(
                windows, lambda window, i: _last_chars(get(windows, i - stride), window)
            )
        return transform(
            windows, lambda window, i: _first_chars(window, get(windows, i + stride))
        )

    return aggregate(
        lit([1 << step for step in range(CONTEXT_CHARS.bit_length())]),
        segments,
        extend_windows,
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums of an integer array by doubling, which takes log n passes instead of n appends."""
    steps = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))

    def add_shifted(acc: Column, step: Column) -> Column:
        return transform(
            acc, lambda x, i: x + zeroifnull(get(acc, i - F.pow(2, step).cast("int")))
        )

    return aggregate(steps, values, add_shifted)


def train_secret_scanner(
    findings_df: DataFrame,
    num_trees: int = 24,
    max_depth: int = 8,
    max_training_rows: int = 50_000,
) -> SecretScanner:
    """Fit the forest on at most `max_training_rows` distinct rows of `value`, `before`, `after`, `path`, `is_secret`.

    Unlabelled rows are dropped, and other nulls are treated as empty strings. Raises ValueError if no rows remain.
    """
    labelled_df = findings_df.select(
        struct("value", "before", "after", "path").alias("finding"),
        col("is_secret").cast("double").alias("label"),
    )
    features = {
        f"f{i}": feature for i, feature in enumerate(extract_features(col("finding")))
    }
    with scratch_scope(findings_df.sparkSession):
        sample_df = bounded_sample(
            materialize(labelled_df.dropna().distinct()), max_training_rows, "finding"
        )
        train_df = materialize(sample_df.withColumns(features).drop("finding"))
        if train_df.isEmpty():
            raise ValueError("there are no labelled findings to learn from")
        # With 0/1 labels, regression trees choose the same splits as Gini impurity, and leaf values are probabilities.
        regressor = RandomForestRegressor(
            numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=4, seed=1
        )
        model = regressor.fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                train_df
            )
        )
    tree_exprs = (
        _tree_as_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    return SecretScanner(f"({' + '.join(tree_exprs)}) / {num_trees}")


def _tree_as_sql(lines: Iterator[str]) -> str:
    """Convert a tree's `toDebugString` lines ('If (feature 3 <= 0.5)', 'Else ...', 'Predict: 1.0') to SQL."""
    line = next(lines).strip()
    if split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
        left = _tree_as_sql(lines)
        _ = next(lines)
        right = _tree_as_sql(lines)
        return f"if(f[{split[1]}] <= {split[2]}D, {left}, {right})"
    return f"{float(line.removeprefix('Predict: '))}D"
