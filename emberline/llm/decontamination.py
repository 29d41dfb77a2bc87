"""Detect benchmark items in a corpus, even when their numbers, names and units were changed.

Only built-in DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.steps import join_decisions, broadcast_if_fits, stored_result
from emberline.sources.scratch import materialize

# Matches words, numbers with separators, and currency, percent and degree symbols.
TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{N}++(?:[.,]\p{N}++){0,8}|[\p{Sc}%°]"
NAME_PATTERN = r"^\p{Lu}\p{M}*\p{Ll}"

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units with a regular "s" plural, followed by symbols, abbreviations and irregular forms.
_COUNTABLE_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    hectare milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint
    quart gallon second minute hour day week month year cent dollar euro rupee degree watt volt
""".split()
UNITS = [unit + suffix for unit in _COUNTABLE_UNITS for suffix in ("", "s")] + """
    $ € £ ¥ % ° mm cm km ft yd mg kg oz lb lbs ml sec min hr hrs mph kph kw kwh inch inches foot
    feet percent yen celsius fahrenheit
""".split()

# Words that often start a sentence, so capitalization does not indicate a proper name.
SENTENCE_OPENERS = """
    a after all an and as at before but by calculate each every find for from given how if in is it
    of on so suppose that the then there these they this to what when where which while who why with
""".split()

_NUMBER, _UNIT, _NAME = range(3)

# Windows with fewer non-slot words are too generic to use as templates and must match verbatim.
_MIN_FIXED_WORDS = 3


@stored_result
def find_benchmark_items(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.6,
    max_conflicts: int = 0,
) -> DataFrame:
    """Find the benchmark items (`item_id`, `text`) contained in each document.

    Both inputs are converted to templates: lowercase tokens without punctuation, in which numbers,
    units and capitalized names become typed slots. A second template without slots matches verbatim
    copies regardless of case. The join key is the hash of each sliding window of `window` tokens; a
    shorter item forms a single window. Matching windows at the same offset form an alignment, which
    is valid if its slots are consistent: each item value always has the same replacement and
    distinct names never share one, with up to `max_conflicts` exceptions. An item matches if valid
    alignments cover at least `min_tokens` of its tokens or the fraction `min_share` of them.

    Returns `doc_id`, `item_id`, `n_tokens` covered, their `share`, and `n_changed_slots`. Texts
    without tokens never match. Rows with the same `doc_id`, including null, are evaluated together.
    """
    items_df = materialize(_build_item_templates(benchmark_df))
    widths = (
        items_df.select(F.least(F.size("tokens"), F.lit(window))).distinct().collect()
    )
    widths = sorted(size for (size,) in widths) or [window]
    num_slots = F.size(F.filter("kinds", _is_slot))
    width = F.size("kinds")
    item_windows_df = materialize(
        _explode_windows(items_df.withColumn("item_size", F.size("tokens")), widths)
        .filter(width == F.least("item_size", F.lit(window)))
        .filter((num_slots == 0) | (width - num_slots >= _MIN_FIXED_WORDS))
        .withColumnsRenamed({"start": "item_start", "values": "item_values"})
    )
    row_bytes = (
        F.octet_length(F.array_join("item_values", "")) + 24 * F.size("kinds") + 64
    )
    matches_df = (
        _explode_windows(_build_templates(docs_df.select("doc_id", "text")), widths)
        .drop("kinds")
        .join(broadcast_if_fits(item_windows_df, row_bytes), "digest")
    )
    return (
        _aggregate_alignments(matches_df)
        .filter(F.col("conflicts") <= max_conflicts)
        .select("*", F.explode("places").alias("place"))
        .groupBy("doc_id", "item_id", "item_size", "place")
        .agg(F.bool_and(F.array_contains("changed", F.col("place"))).alias("changed"))
        .groupBy("doc_id", "item_id", "item_size")
        .agg(
            F.count("*").alias("n_tokens"),
            F.count_if("changed").alias("n_changed_slots"),
        )
        .withColumn("share", F.col("n_tokens") / F.col("item_size"))
        .filter((F.col("n_tokens") >= min_tokens) | (F.col("share") >= min_share))
        .select("doc_id", "item_id", "n_tokens", "share", "n_changed_slots")
    )


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Add `contaminated`, `n_items`, and the best match's `item_id`, `share` and `n_changed_slots`.

    The best match is the item with the highest coverage, with ties broken by lowest `item_id`. See
    `find_benchmark_items` for options and edge cases.
    """
    best_match = F.min(
        F.struct(
            (-F.col("share")).alias("order"), "item_id", "share", "n_changed_slots"
        )
    )
    matches_df = find_benchmark_items(docs_df, benchmark_df, **options)
    joined_df, decision_col = join_decisions(
        docs_df,
        matches_df.groupBy("doc_id").agg(
            F.count("*").alias("n_items"), best_match.alias("best")
        ),
    )
    output_cols = {
        "contaminated": F.col(decision_col).isNotNull(),
        "n_items": F.zeroifnull(f"{decision_col}.n_items"),
        "item_id": F.col(f"{decision_col}.best.item_id"),
        "share": F.zeroifnull(f"{decision_col}.best.share"),
        "n_changed_slots": F.zeroifnull(f"{decision_col}.best.n_changed_slots"),
    }
    return joined_df.withColumns(output_cols).drop(decision_col)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Drop documents in which `find_benchmark_items` finds a match."""
    contaminated_ids_df = (
        find_benchmark_items(docs_df, benchmark_df, **options)
        .select("doc_id")
        .distinct()
    )
    joined_df, decision_col = join_decisions(
        docs_df, broadcast_if_fits(materialize(contaminated_ids_df))
    )
    return joined_df.filter(F.col(decision_col).isNull()).drop(decision_col)


def _is_slot(shape: Column) -> Column:
    return shape.between(_NUMBER, _NAME)


def _build_item_templates(benchmark_df: DataFrame) -> DataFrame:
    """Build the distinct templates of each item from its original and lowercased text."""
    variants_df = benchmark_df.select(
        "item_id", F.explode(F.array("text", F.lower("text"))).alias("text")
    )
    return (
        _build_templates(variants_df)
        .filter("size(tokens) > 0")
        .withColumn("form", F.xxhash64("shapes"))
        .dropDuplicates(["item_id", "form"])
    )


def _build_templates(df: DataFrame) -> DataFrame:
    """Replace `text` with `tokens` and `shapes`, emitting one row with slots and one without.

    A token's shape is either its slot type or the hash of the lowercased word.
    """

    def token_shape(token: Column, word: Column) -> Column:
        return (
            F.when(word.isin(NUMBER_WORDS) | ((token >= "0") & (token < ":")), _NUMBER)
            .when(word.isin(UNITS), _UNIT)
            .when(
                (token != word)
                & ~word.isin(SENTENCE_OPENERS)
                & token.rlike(NAME_PATTERN),
                _NAME,
            )
            .otherwise(F.xxhash64(word))
        )

    word_hashes = F.transform("words", lambda word: F.xxhash64(word))
    return (
        df.withColumn("tokens", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0))
        .withColumn("words", F.transform("tokens", F.lower))
        .withColumn(
            "both", F.array(F.zip_with("tokens", "words", token_shape), word_hashes)
        )
        # With a plain explode, Spark would infer a filter that evaluates these expressions again.
        .withColumn("shapes", F.explode_outer("both"))
        .drop("text", "words", "both")
    )


def _explode_windows(templates_df: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per window of each width, with its `start`, `digest`, `values` and `kinds`."""
    start = F.col("start")
    values = F.slice("tokens", start + 1, "width")

    def hash_window(width: int) -> Column:
        return F.xxhash64(*(F.col("shapes")[start + offset] for offset in range(width)))

    digest = hash_window(widths[-1])
    for width in widths[:-1]:
        digest = F.when(F.col("width") == width, hash_window(width)).otherwise(digest)
    last_start = F.size("tokens") - F.col("width")
    return (
        templates_df.withColumn("width", F.explode(F.lit(widths)))
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumns(
            {
                "digest": digest,
                "values": values,
                "kinds": F.slice("shapes", start + 1, "width"),
            }
        )
        .drop("tokens", "shapes", "width")
    )


def _aggregate_alignments(matches_df: DataFrame) -> DataFrame:
    """Per alignment, collect covered (`places`) and `changed` item positions and count `conflicts`.

    Each collected set is bounded by the number of tokens in the item.
    """
    alignment_key = ["doc_id", "item_id", "item_size", "form", "offset"]
    tokens_df = matches_df.select(
        "*",
        (F.col("start") - F.col("item_start")).alias("offset"),
        F.posexplode("kinds").alias("at", "kind"),
    ).selectExpr(
        *alignment_key,
        "kind",
        "item_start + at AS place",
        "lower(item_values[at]) AS old",
        "lower(values[at]) AS new",
    )
    is_slot = _is_slot(F.col("kind"))
    is_name = F.col("kind") == _NAME

    def count_distinct_if(condition: Column, *columns: str) -> Column:
        return F.size(F.collect_set(F.when(condition, F.xxhash64(*columns))))

    value_conflicts = count_distinct_if(is_slot, "old", "new") - count_distinct_if(
        is_slot, "old"
    )
    name_conflicts = count_distinct_if(is_name, "old", "new") - count_distinct_if(
        is_name, "new"
    )
    return tokens_df.groupBy(*alignment_key).agg(
        F.collect_set("place").alias("places"),
        F.collect_set(F.when(F.col("old") != F.col("new"), F.col("place"))).alias(
            "changed"
        ),
        (value_conflicts + name_conflicts).alias("conflicts"),
    )
