"""Match free-text invoice lines to products based on their co-occurrence in shipments.

An invoice's *shipment* is the set of loads it was received with, usually a single load. Within a
shipment, a description and a product are a likely match if they have the same total quantity or
the description contains a word from the product's family name, and more likely if both hold. Each
condition yields a blocking key (the ``clue`` column) that contributes a weighted vote. The weight
decreases with the word's frequency, the number of matching products and the number of loads.

The product with the most votes is selected. Each key's most frequently scanned product is an
initial candidate, and the best of these sets a lower bound on the score. A description is then
joined to all products of only those keys needed to exceed that bound. Products with identical keys
are scored once per group, as are descriptions. Ties go to an initial candidate, then the lowest id.

The ``goods`` column identifies a description by the hash of its canonical spelling.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.text import canonical_spelling
from dockflow.operators.fan_out import FanOut
from dockflow.operators.groups import group_digest, union_all
from dockflow.operators.joins import lookup, semi_join
from dockflow.plans.catalogue.records import get_product_families
from dockflow.plans.invoices.links import get_registered_invoice_keys
from dockflow.plans.invoices.receipts import get_load_invoice_keys
from dockflow.plans.scans.durations import distinct_scans
from dockflow.sources.schemas import INVOICE_ID, LOAD_ID
from dockflow.sources.tables import Source, read_scans, read_table
from dockflow.storage.scratch import materialize, materialize_with_metrics

# Blocking rules: the fields a description and a product must share in a shipment, and their votes.
CLUES = {("word", "quantity"): 4, ("word",): 2, ("quantity",): 1}
# Smoothing votes reserved for "no match", so that sparse evidence gives a low confidence.
DOUBT = 2

# Votes are stored as integer millionths, so sums and ties do not depend on summation order.
_VOTE_UNITS = 1_000_000


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0))


def sum_scanned_quantities(scans: DataFrame) -> DataFrame:
    """Deduplicate scans and sum the scanned ``quantity`` per load and product."""
    return (
        distinct_scans(scans)
        .groupBy(LOAD_ID, "prod_id")
        .agg(F.sum("qtt_chek").alias("quantity"))
    )


def _read_invoice_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read invoice lines and add ``text_id``, a hash that replaces the description in shuffles."""
    items = read_table(spark, source, "nota_fiscal_item")
    return items.withColumn("text_id", F.xxhash64("descricao"))


class _Shipments:
    """Shipment data used for matching and reconciliation.

    ``counted`` holds scanned quantities per load, ``billed`` holds invoiced quantities per
    shipment, and ``members`` maps shipments to their loads.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        receipts = get_load_invoice_keys(read_table(spark, source, "inv_received_load"))
        shipment_by_key = materialize(
            receipts.groupBy("nf_key").agg(
                F.bit_xor(F.xxhash64(LOAD_ID)).alias("shipment"),
                F.count("*").alias("loads"),
            )
        )
        invoices = get_registered_invoice_keys(read_table(spark, source, "nota_fiscal"))
        invoices = lookup(invoices, shipment_by_key, "nf_key", "inner")
        self.members = materialize(
            lookup(receipts, shipment_by_key, "nf_key", "inner")
            .drop("nf_key")
            .distinct()
        )
        self.counted = materialize(sum_scanned_quantities(read_scans(spark, source)))
        self.billed = materialize(
            lookup(_read_invoice_lines(spark, source), invoices, INVOICE_ID, "inner")
            .groupBy("shipment", "loads", "text_id")
            .agg(F.sum("quantidade_vendida_embalagem").alias("quantity"))
        )


def _build_blocking_keys(rows: DataFrame) -> DataFrame:
    """Expand rows with a nullable ``word`` into hashed, shipment-scoped keys (``clue``)."""

    def build_key(shared: tuple[str, ...], votes: int) -> Column:
        rule_applies = F.isnotnull("word") == ("word" in shared)
        quantity_ok = F.isnotnull("quantity") | F.lit("quantity" not in shared)
        key = F.when(
            rule_applies & quantity_ok, F.xxhash64(F.lit(votes), "shipment", *shared)
        )
        return F.struct(key.alias("clue"), F.lit(votes).alias("votes"))

    blocking_keys = F.array(
        *(build_key(shared, votes) for shared, votes in CLUES.items())
    )
    return rows.select("*", F.inline(blocking_keys)).dropna(subset="clue")


def _explode_words(rows: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per word, plus one row with a null word."""
    words = F.array_append(F.coalesce("words", F.array()), F.lit(None).cast("string"))
    return rows.withColumn("word", F.explode(words)).drop("words")


def _product_blocking_keys(shipments: _Shipments, products: DataFrame) -> DataFrame:
    """Return each product's blocking keys, with its load count as ``appearances``."""
    counted = shipments.counted.dropna(subset="prod_id")
    load_counts = counted.groupBy("prod_id").agg(F.count("*").alias("appearances"))
    totals = (
        lookup(counted, shipments.members, LOAD_ID, "inner")
        .groupBy("shipment", "prod_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    enriched = lookup(totals, lookup(load_counts, products, "prod_id"), "prod_id")
    return _build_blocking_keys(_explode_words(enriched)).select(
        "clue", "prod_id", "appearances"
    )


def _select_informative_words(texts: DataFrame, word_weights: DataFrame) -> DataFrame:
    """Return each ``word`` with a positive ``rarity`` per ``goods``, plus one null-word row."""
    words = _explode_words(texts.select("goods", "words"))
    return (
        lookup(words, word_weights, "word")
        .filter("word IS NULL OR rarity > 0")
        .distinct()
    )


def _filter_family_words(
    families: DataFrame, informative_words: DataFrame
) -> DataFrame:
    """Restrict each family's ``words`` to those that occur in at least one description."""
    words = semi_join(_explode_words(families), informative_words, "word")
    return words.groupBy("family_name").agg(F.collect_list("word").alias("words"))


def _description_blocking_keys(
    shipments: _Shipments, texts: DataFrame, informative_words: DataFrame
) -> DataFrame:
    """Return each description's blocking keys with their weighted ``votes``."""
    totals = (
        lookup(shipments.billed, texts, "text_id", "inner")
        .groupBy("shipment", "loads", "goods")
        .agg(F.sum("quantity").alias("quantity"))
    )
    with_words = lookup(totals, informative_words, "goods", "inner")
    votes = F.col("votes") * F.coalesce("rarity", F.lit(1)) / F.col("loads")
    return _build_blocking_keys(with_words).select(
        "clue", "goods", votes.alias("votes")
    )


def _select_best_candidates(
    candidates: DataFrame, key_votes: DataFrame, fitting: DataFrame
) -> DataFrame:
    """Add matching ``key_votes`` to each candidate's score and return the best per ``goods``."""
    candidates = candidates.select("goods", "possible", "prod_id", "votes")
    key_votes = key_votes.select("goods", "clue", "votes")
    candidate_votes = lookup(key_votes, candidates.drop("votes"), "goods", "inner")
    return (
        union_all(
            [
                candidates,
                lookup(candidate_votes, fitting, ["clue", "prod_id"], "left_semi"),
            ]
        )
        .groupBy("goods", "possible", "prod_id")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("goods", "possible")
        .agg(
            F.min_by("prod_id", F.struct(-F.col("votes"), "prod_id")).alias("prod_id"),
            F.max("votes").alias("votes"),
        )
    )


def _find_representatives(rows: DataFrame, id_col: str, *value_cols: str) -> DataFrame:
    """Map each id to ``stand_in``, the lowest id whose rows have identical ``value_cols``."""
    digests = materialize(
        rows.groupBy(id_col).agg(group_digest(*value_cols).alias("class"))
    )
    representatives = digests.groupBy("class").agg(F.min(id_col).alias("stand_in"))
    return lookup(digests, representatives, "class").drop("class")


def _find_better_candidates(
    initial_matches: DataFrame, shared: DataFrame, fitting: DataFrame
) -> DataFrame:
    """Return the best product per ``goods`` by ``shared`` votes, if it beats the initial match.

    The least selective keys are pruned while their cumulative votes (``rest``) do not exceed the
    initial match's score. A better product must match one of the remaining keys, so only those
    keys generate candidates.
    """
    lower_bounds = initial_matches.select(
        "goods", "possible", F.col("votes").alias("lead")
    )
    votes_by_block_size = shared.groupBy("goods", "products").agg(
        F.sum("votes").alias("votes")
    )
    largest_block_first = Window.partitionBy("goods").orderBy(F.desc("products"))
    cutoffs = (
        lookup(votes_by_block_size, lower_bounds, "goods", "inner")
        .withColumn("rest", F.sum("votes").over(largest_block_first) - F.col("votes"))
        .filter("votes + rest > lead")
        .groupBy(*lower_bounds.columns)
        .agg(F.max("products").alias("widest"), F.min("rest").alias("rest"))
    )
    key_votes = materialize(lookup(shared.drop("prod_id"), cutoffs, "goods", "inner"))
    representatives = _find_representatives(key_votes, "goods", "clue", "votes", "lead")
    key_votes = materialize(
        semi_join(key_votes, representatives.filter("goods = stand_in"), "goods")
    )
    fitting = semi_join(fitting, key_votes, "clue")
    products = _find_representatives(fitting, "prod_id", "clue").filter(
        "prod_id = stand_in"
    )
    fitting = materialize(semi_join(fitting, products, "prod_id"))

    selective_keys = key_votes.filter("products <= widest")
    block_sizes = (
        union_all([selective_keys, fitting])
        .groupBy("clue")
        .agg(F.count("goods"), F.count("prod_id"))
    )
    candidates = (
        FanOut(block_sizes)
        .join(selective_keys, fitting)
        .groupBy(*lower_bounds.columns, "rest", "prod_id")
        .agg(F.sum("votes").alias("votes"))
        .filter("votes + rest > lead")
    )
    best = _select_best_candidates(
        candidates, key_votes.filter("products > widest"), fitting
    )
    best = best.select(F.col("goods").alias("stand_in"), "prod_id", "votes")
    rescored = lookup(
        representatives.join(lower_bounds, "goods"), best, "stand_in", "inner"
    )
    return rescored.filter("votes > lead").drop("lead", "stand_in")


def _winners(offered: DataFrame, fitting: DataFrame) -> DataFrame:
    """Return the product with the most votes per ``goods``.

    ``offered`` holds the descriptions' blocking keys and ``fitting`` holds the products'. A key's
    votes are split evenly among its products.
    """
    top_product = F.min_by("prod_id", F.struct(-F.col("appearances"), "prod_id")).alias(
        "prod_id"
    )
    initial_candidates = fitting.groupBy("clue").agg(
        top_product, F.count("*").alias("products")
    )
    vote_share = F.ceil(_VOTE_UNITS * F.col("votes") / F.col("products"))
    key_votes = materialize(
        lookup(offered, initial_candidates, "clue", "inner").withColumn(
            "votes", vote_share
        )
    )

    has_one_product = F.col("products") == 1
    scores = key_votes.groupBy("goods", "prod_id").agg(
        F.sum(F.when(has_one_product, F.col("votes")).otherwise(0)).alias("votes"),
        F.sum(F.when(~has_one_product, F.col("votes")).otherwise(0)).alias("open"),
    )
    score_bounds = scores.groupBy("goods").agg(
        (F.max("votes") - F.sum("open")).alias("needed"),
        (F.sum("votes") + F.sum("open")).alias("possible"),
    )
    candidates = lookup(scores, score_bounds, "goods", "inner").filter(
        "votes >= needed"
    )
    shared = key_votes.filter(~has_one_product)
    # Only description keys that match multiple products are joined again.
    fitting = materialize(semi_join(fitting.select("clue", "prod_id"), shared, "clue"))
    initial_matches = materialize(_select_best_candidates(candidates, shared, fitting))
    votes = F.col("votes") / _VOTE_UNITS
    return (
        union_all(
            [initial_matches, _find_better_candidates(initial_matches, shared, fitting)]
        )
        .groupBy("goods")
        .agg(
            F.max_by("prod_id", "votes").alias("prod_id"),
            F.max(votes).alias("votes"),
            F.max(votes / (F.col("possible") / _VOTE_UNITS + DOUBT)).alias(
                "confidence"
            ),
        )
    )


def _infer_product_matches(
    spark: SparkSession, source: Source, shipments: _Shipments
) -> DataFrame:
    """Return the best ``prod_id`` per ``text_id``, its ``votes`` and vote share (``confidence``).

    Votes are pooled across spelling variants of the same description.
    """
    products = get_product_families(read_table(spark, source, "product_doc"))
    family_names = products.select("family_name").dropna().distinct()
    families, metrics = materialize_with_metrics(
        family_names.withColumn(
            "words", _distinct_words(canonical_spelling("family_name"))
        )
    )
    rarity = 1 - F.log(F.count_distinct("words")) / F.log1p(F.lit(metrics["rows"]))
    word_weights = (
        families.withColumn("word", F.explode("words")).groupBy("word").agg(rarity)
    )

    spelling = canonical_spelling("descricao")
    texts = materialize(
        _read_invoice_lines(spark, source)
        .select("text_id", "descricao")
        .distinct()
        .select("text_id", spelling.alias("spelling"))
    )
    texts = texts.filter("spelling != ''").select(
        "text_id",
        F.xxhash64("spelling").alias("goods"),
        _distinct_words(F.col("spelling")).alias("words"),
    )
    informative_words = materialize(
        _select_informative_words(texts, word_weights.toDF("word", "rarity"))
    )
    products = lookup(
        products, _filter_family_words(families, informative_words), "family_name"
    )
    product_keys = materialize(_product_blocking_keys(shipments, products))
    best_matches = _winners(
        _description_blocking_keys(shipments, texts, informative_words), product_keys
    )
    return lookup(texts, best_matches, "goods", "inner").drop("goods", "words")


def item_product_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match each invoice line to its most likely product, with a confidence score.

    Lines whose description shares no blocking key with a product get a null product and zero votes.
    """
    matches = _infer_product_matches(spark, source, _Shipments(spark, source))
    matched = lookup(_read_invoice_lines(spark, source), matches, "text_id").fillna(
        0, ["votes", "confidence"]
    )
    return matched.select(
        "item_id", INVOICE_ID, "descricao", "prod_id", "votes", "confidence"
    )


def product_quantity_reconciliation(
    spark: SparkSession, source: Source, *, min_confidence: float = 0.5
) -> DataFrame:
    """Reconcile counted and invoiced quantities per scanned load and product.

    A multi-load invoice counts in full for each load. The null-product row aggregates scans without
    a product, lines matched below ``min_confidence``, and multi-load invoice lines whose product is
    not on this load. Each load's rows therefore sum to its total quantities.
    """
    shipments = _Shipments(spark, source)
    matches = _infer_product_matches(spark, source, shipments)
    billed = materialize(
        lookup(
            shipments.billed,
            matches.filter(F.col("confidence") >= min_confidence),
            "text_id",
        )
        .groupBy("shipment", "loads", "prod_id")
        .agg(F.sum("quantity").alias("invoiced"))
    )
    members = materialize(semi_join(shipments.members, shipments.counted, LOAD_ID))
    # A single-load shipment's invoiced quantities all go to that load, leaving no remainder.
    single_load_dfs = (df.filter("loads = 1").drop("loads") for df in (billed, members))
    single_load_billed = lookup(*single_load_dfs, "shipment", "inner").drop("shipment")
    billed, members = (df.filter("loads > 1").drop("loads") for df in (billed, members))
    load_products = lookup(
        shipments.counted.drop("quantity"), members, LOAD_ID, "inner"
    )
    allocated = lookup(load_products, billed, ["shipment", "prod_id"], "inner").drop(
        "shipment"
    )
    totals = billed.groupBy("shipment").agg(F.sum("invoiced").alias("invoiced"))
    unallocated = (
        lookup(members, totals, "shipment", "inner")
        .select(LOAD_ID, "invoiced")
        .union(allocated.select(LOAD_ID, -F.col("invoiced")))
        .groupBy(LOAD_ID)
        .agg(F.sum("invoiced").alias("invoiced"))
        .filter("invoiced != 0")
    )
    counted = shipments.counted.withColumnRenamed("quantity", "counted")
    reconciled = (
        union_all([counted, single_load_billed, allocated, unallocated])
        .groupBy(LOAD_ID, "prod_id")
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in ("counted", "invoiced"))
        )
    )
    return reconciled.withColumn("difference", F.col("counted") - F.col("invoiced"))
