"""Quality rules that are evaluated once and then reused by any number of policies.

Scanning the text is the expensive step. It produces a ledger with one narrow row per document: its
metrics and a bitmask of failed rules. A policy is a mask over those bits, so evaluating a new
policy or running a rule ablation needs only the ledger. Only DataFrame operations are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stockloom.llm.corpus import (
    WORD_PATTERN,
    select_with_original_row,
    project_with_barrier,
)
from stockloom.operators.relational import aggregate, derive, project

# Maps each rule to its failure condition. A rule's position is its bit in stored ledgers, so
# this mapping is append-only: add a new rule to change a threshold.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum({RULE_BITS[name] for name in self.rules})

    @property
    def accepts(self) -> str:
        """A SQL predicate that is true for ledger rows that pass the policy."""
        return f"(failure_bits & {self.mask}) = 0"


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
WEB_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "symbol_heavy",
        "repeated_lines",
        "shouting",
        "few_letters",
        "bullet_list",
        "cut_off_lines",
    ),
)

_METRIC_EXPRS = {
    "n_words": "size(words)",
    "word_chars": "length(packed)",
    "n_symbols": "regexp_count(packed, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    # Count each repeated trigram's words only up to the start of the next, so overlaps count once.
    # For the last trigram `next` is null, which `least` ignores.
    "n_repeat_words": """aggregate(
        zip_with(repeats, slice(repeats, 2, size(repeats)), (here, next) -> least(next - here, 3)),
        0, (total, covered) -> total + covered)""",
    "n_lines": "size(lines)",
    "n_letters": r"length(regexp_replace(packed, r'[^\p{L}\p{M}]+', ''))",
    "n_capitals": r"regexp_count(packed, r'\p{Lu}')",
    "n_bullet_lines": r"size(filter(lines, line -> left(ltrim(line), 2) IN ('- ', '* ', '• ')))",
    "n_ellipsis_lines": """size(filter(
        lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))""",
}


def build_quality_ledger(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, full-text quality metrics and `failure_bits` for each input row.

    `word_chars` counts the code points in words, and `n_symbols` counts those in `#*$%&|<>`. Only
    lines containing a word are counted; `n_dup_lines` counts duplicates of an earlier line.
    `n_repeat_words` counts the words covered by a trigram that occurs more than once. Null text is
    treated as empty: all metrics are zero and it fails `too_few_words`. Duplicate rows are
    preserved. No shuffle is required.
    """
    return _add_quality_metrics(docs).drop("original")


def apply_policy(ledger: DataFrame, policy: QualityPolicy = WEB_POLICY) -> DataFrame:
    """Add or overwrite the ledger's `kept` and `policy_version` columns."""
    return derive(ledger, kept=policy.accepts, policy_version=str(policy.version))


def filter_by_quality(docs: DataFrame, policy: QualityPolicy = WEB_POLICY) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged."""
    return _add_quality_metrics(docs).filter(policy.accepts).select("original.*")


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = WEB_POLICY
) -> DataFrame:
    """Count each policy rule's failures, and the documents and words recovered by removing it.

    `implied_bits` is the bitmask of other rules that all of the rule's failing documents also fail,
    so a nonzero value means the rule is redundant on this data. It is null if no document fails
    the rule. An empty ledger returns no rows.
    """
    failure_patterns = aggregate(
        project(ledger, "n_words", failed=f"failure_bits & {policy.mask}"),
        ["failed"],
        documents="count(*)",
        words="sum(n_words)",
    )
    rule_bit_entries = ", ".join(
        f"'{name}', {RULE_BITS[name]}L" for name in dict.fromkeys(policy.rules)
    )
    return aggregate(
        project(
            failure_patterns, "*", f"explode(map({rule_bit_entries})) AS (rule, bit)"
        ),
        ["rule"],
        failing_documents="sum(if((failed & bit) != 0, documents, 0))",
        regained_documents="sum(if(failed = bit, documents, 0))",
        regained_words="sum(if(failed = bit, words, 0))",
        implied_bits="bit_and(if((failed & bit) != 0, failed ^ bit, NULL))",
    )


def _add_quality_metrics(docs: DataFrame) -> DataFrame:
    tokenized = project(
        select_with_original_row(docs),
        "doc_id",
        "original",
        words=f"regexp_extract_all(text, r'{WORD_PATTERN}', 0)",
        lines=rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}')",
    )
    # Sort each document's trigrams so exact duplicates are adjacent and can be found within the
    # row. The last two trigrams are padded with nulls, so they never match another.
    with_trigrams = derive(
        tokenized,
        packed="array_join(words, '')",
        windows="""sort_array(CAST(
            arrays_zip(
                words, slice(words, 2, size(words)), slice(words, 3, size(words)),
                sequence(1, greatest(size(words), 1)))
            AS array<struct<a: string, b: string, c: string, start: int>>))""",
    )
    with_next_trigrams = derive(
        with_trigrams, following="slice(windows, 2, size(windows))"
    )
    with_duplicate_pairs = derive(
        with_next_trigrams,
        twins="""filter(arrays_zip(windows, following), pair ->
            pair.windows.c = pair.following.c AND pair.windows.b = pair.following.b
            AND pair.windows.a = pair.following.a)""",
    )
    metrics = project_with_barrier(
        derive(
            with_duplicate_pairs,
            repeats="sort_array(concat(twins.windows.start, twins.following.start))",
        ),
        "doc_id",
        "original",
        **{name: f"bigint({expression})" for name, expression in _METRIC_EXPRS.items()},
    )
    failure_bits_expr = " | ".join(
        f"if({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    return derive(metrics, failure_bits=failure_bits_expr)
