"""Boilerplate removal: drop lines whose template recurs across documents. Uses only built-in Spark functions.

Templates come from a fixed-depth parse tree, as in the Drain log parser (He et al., ICWS 2017). Drain processes
lines sequentially; here each leaf is split by token frequency, so the result does not depend on line order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.corpus import MAX_BROADCAST_KEYS, text_or_empty
from ratebook.operators.keyed import lookup_join, union_all, with_group_aggregates
from ratebook.sources.scratch import materialize

WILDCARD = "<*>"

# Matches tokens containing a digit, an @ or a slash: numbers, dates, email addresses, URLs and paths.
_VARIABLE_TOKEN_PATTERN = "(?<![^ ])[^ 0-9@/]*+[0-9@/][^ ]*"
_MAX_BROADCAST_LEAVES = 2_000_000
# A leaf with more tokens than this is treated as skewed (`crowded`) and distributed across tasks.
_LEAF_TOKENS_PER_TASK = 20_000


@dataclass(frozen=True)
class TemplateRules:
    """Settings for template extraction and boilerplate detection.

    A line is routed to a leaf by its token count and then by its first `depth` tokens, with obviously variable
    tokens masked. Within the leaf, its tokens are ranked by the number of texts that have them at the same position.
    The most frequent stay fixed until they cover both `similarity` of the line and `min_fixed_chars` characters,
    including ties; the rest become wildcards. A masked line shorter than that is its own template. A template is
    recurring if it appears in at least `min_documents` distinct texts.
    """

    depth: int = 2
    similarity: float = 0.6
    min_fixed_chars: int = 15
    min_documents: int = 5


def find_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return lines with a recurring template: `text_id`, 0-based `line_no`, `template` and its `documents` count."""
    lines = materialize(_get_lines_in_frequent_leaves(docs, rules))
    templates = materialize(
        union_all(_mine_templates(lines, rules, skewed) for skewed in (False, True))
    )
    parsed = lookup_join(
        lines.select("text_id", "line_no", "shape_id"), templates, ["shape_id"], "inner"
    )
    parsed = materialize(parsed.drop("shape_id"))
    doc_counts = parsed.groupBy("template").agg(
        F.count_distinct("text_id").alias("documents")
    )
    recurring = doc_counts.filter(F.col("documents") >= rules.min_documents)
    return lookup_join(parsed, recurring, ["template"], "inner").select(
        "text_id", "line_no", "template", "documents"
    )


def remove_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Remove lines with a recurring template from each document.

    Returns `doc_id`, the cleaned `text`, `n_lines`, `n_dropped` and `dropped` (line number and template) per row.

    Every occurrence is removed, including the first; other lines are preserved byte for byte. Lines are split on
    line feeds, and tokens on spaces, tabs and carriage returns. Blank lines are always kept. Lines consisting only of
    a number, date or URL share one template. Identical texts count as one document, so duplicates do not turn each
    other into boilerplate. A null text stays null and has no lines. Texts and lines are never truncated.
    Ids do not affect matching, and other columns are ignored. Empty input returns an empty DataFrame.

    If the keys of the affected texts are few enough to broadcast, unaffected texts are not shuffled.
    """
    dropped_lines = F.sort_array(F.collect_set(F.struct("line_no", "template")))
    edits = materialize(
        find_template_lines(docs, rules)
        .groupBy("text_id")
        .agg(dropped_lines.alias("dropped"))
    )
    rows = docs.select("doc_id", "text", _text_id())
    unchanged_dfs = []
    if edits.count() <= MAX_BROADCAST_KEYS:
        edit_keys = F.broadcast(edits.selectExpr("xxhash64(text_id) mark"))
        has_edits = F.expr("xxhash64(text_id) = mark")
        rows, unchanged_dfs = rows.join(edit_keys, has_edits, "left_semi"), [
            rows.join(edit_keys, has_edits, "left_anti")
        ]
    remaining_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped.line_no), line_no -> lines[line_no])"
    return (
        union_all([lookup_join(rows, edits, ["text_id"]), *unchanged_dfs])
        .withColumn("lines", F.split("text", "\n"))
        .selectExpr(
            "doc_id",
            f"if(dropped IS NULL, text, array_join({remaining_sql}, '\\n')) AS text",
            "coalesce(array_size(lines), 0) AS n_lines",
            "coalesce(array_size(dropped), 0) AS n_dropped",
            "coalesce(dropped, array()) AS dropped",
        )
    )


def _text_id() -> Column:
    return F.unhex(F.md5(text_or_empty())).alias("text_id")


def _mask_variable_tokens(tokens: Column) -> Column:
    return F.regexp_replace(
        F.array_join(tokens, " "), _VARIABLE_TOKEN_PATTERN, WILDCARD
    )


def _get_lines_in_frequent_leaves(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return lines whose `leaf` has enough distinct texts for a recurring template, with the masked line as `shape`."""
    normalized_text = F.replace(
        F.replace("text", F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    tokens = F.col("tokens")
    lines = (
        docs.select(_text_id(), normalized_text.alias("spaced"))
        .select(
            "text_id", F.posexplode(F.split("spaced", "\n")).alias("line_no", "line")
        )
        .select(
            "text_id",
            "line_no",
            F.array_remove(F.split("line", " "), "").alias("tokens"),
        )
        .withColumn(
            "leaf",
            F.xxhash64(
                F.size(tokens), _mask_variable_tokens(F.slice(tokens, 1, rules.depth))
            ),
        )
    )
    is_skewed = F.sum(F.size(tokens) + 1) > _LEAF_TOKENS_PER_TASK
    leaves = lines.groupBy("leaf").agg(
        F.count_distinct("text_id").alias("texts"), is_skewed.alias("crowded")
    )
    frequent_leaves = materialize(
        leaves.filter(F.col("texts") >= rules.min_documents).drop("texts")
    )
    if frequent_leaves.count() <= _MAX_BROADCAST_LEAVES:
        frequent_leaves = F.broadcast(frequent_leaves)
    return (
        lines.join(frequent_leaves, "leaf")
        .select(
            "text_id",
            "line_no",
            "leaf",
            "crowded",
            _mask_variable_tokens(tokens).alias("shape"),
        )
        .withColumn("shape_id", F.unhex(F.md5("shape")))
    )


def _mine_templates(lines: DataFrame, rules: TemplateRules, skewed: bool) -> DataFrame:
    """Return `shape_id` and `template` for either the skewed or the non-skewed leaves.

    Templates that retain a rare token cannot recur and are filtered out.

    Every grouping key includes the leaf, so non-skewed leaves are shuffled once, as lines, and never as tokens.
    Skewed leaves are partitioned by token, and hot tokens shared by many distinct lines are aggregated separately.
    """
    lines = lines.filter((F.col("crowded") == skewed) & (F.col("shape") != "")).select(
        "leaf", "shape", "text_id"
    )
    token_keys = ["leaf", "position", "token"]
    shape_keys = ["leaf", "shape_id"]
    required_chars = F.greatest(
        F.length("shape") * rules.similarity, F.lit(rules.min_fixed_chars)
    )
    tokens = (
        (lines if skewed else lines.repartition("leaf"))
        .groupBy("leaf", "shape")
        .agg(F.count_distinct("text_id").alias("texts"))
        .withColumns({"needed": required_chars, "shape_id": F.unhex(F.md5("shape"))})
        .select(
            *shape_keys,
            "texts",
            "needed",
            F.posexplode(F.split("shape", " ")).alias("position", "token"),
        )
    )
    if skewed:
        token_support = with_group_aggregates(
            tokens, token_keys, tokens, support=F.sum("texts")
        )
    else:
        token_support = tokens.withColumn(
            "support", F.sum("texts").over(Window.partitionBy(*token_keys))
        )
    higher_support_window = (
        Window.partitionBy(*shape_keys)
        .orderBy(F.desc("support"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    chars_before = F.sum(F.length("token") + 1).over(higher_support_window) - 1
    return (
        token_support.withColumn(
            "support", F.expr(f"if(support < {rules.min_documents}, 0, support)")
        )
        .withColumn(
            "token",
            F.when(chars_before >= F.col("needed"), WILDCARD).otherwise(F.col("token")),
        )
        .withColumn(
            "may_recur",
            F.expr(f"every(support > 0 OR token = '{WILDCARD}')").over(
                Window.partitionBy(*shape_keys)
            ),
        )
        .filter("may_recur")
        .groupBy(*shape_keys)
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(position, token))).token, ' ') AS template"
            )
        )
        .drop("leaf")
    )
