"""Exact top-k similar podcasts by the Jaccard similarity of their audiences.

Counting shared authors with a self-join is quadratic in each author's degree, so a single account
that reviews everything would make it prohibitively expensive. Pairs are therefore generated only
for regular authors, those with at most `prolific_threshold` podcasts.

These pairs, plus a few likely matches, give each podcast a threshold (`floor`): the minimum
similarity needed to enter its top k. A pair that shares only prolific authors becomes a candidate
if its exact upper bound reaches that threshold (Xiao et al., "Top-k Set Similarity Joins", ICDE
2009). Shared prolific authors are then counted exactly for every pair found either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, explode, expr, lit, xxhash64

from earshot.network.graph import AudienceGraph, build_distinct_links
from earshot.operators.joins import skew_join
from earshot.operators.ranking import top_n_per_group
from earshot.operators.sequences import Sequences
from earshot.operators.sizes import estimate_partition_count
from earshot.storage.scratch import materialize
from earshot.warehouse.star import read_clean_reviews

# MinHash LSH bands. Podcasts that match on every hash in a band probably share several authors.
_BANDS = ((0, 1), (2, 3), (4, 5, 6), (1, 3, 7), (0, 2, 4, 7), (1, 2, 5, 6))


def find_similar_podcasts(
    reviews: DataFrame, count: int = 5, prolific_threshold: int = 500
) -> DataFrame:
    """Return each podcast's top `count` matches among those sharing at least two authors."""
    graph = AudienceGraph(build_distinct_links(reviews))
    top_k = _select_most_similar(
        graph, count_shared_authors(graph, count, prolific_threshold), count
    )
    return top_k.select(
        "podcast_id", "place", "similar_podcast_id", "shared_reviewers", "similarity"
    )


def count_shared_authors(
    graph: AudienceGraph, count: int, prolific_threshold: int
) -> DataFrame:
    """Return distinct (a, b, shared) rows for a superset of the pairs that can reach a top k."""
    regular_pairs = _build_regular_author_pairs(
        graph.edges.filter(f"author_degree <= {prolific_threshold}")
    )
    prolific_edges = graph.edges.filter(f"author_degree > {prolific_threshold}")
    if prolific_edges.isEmpty():
        return materialize(
            _sum_shared_counts(regular_pairs).filter("shared >= 2"), "pairs"
        )

    index = _ProlificAuthorIndex(prolific_edges, graph.podcasts, count)
    seed_pairs = index.count_in(
        _sum_shared_counts(regular_pairs.union(index.likely_pairs()))
    )
    thresholds = _select_most_similar(graph, seed_pairs, count).filter(
        f"place = {count}"
    )
    candidates = index.candidates(
        thresholds.selectExpr("podcast", "similarity AS floor")
    )
    return seed_pairs.union(
        index.count_in(candidates.join(seed_pairs, ["a", "b"], "left_anti"))
    )


def _select_most_similar(
    graph: AudienceGraph, pairs: DataFrame, count: int
) -> DataFrame:
    podcasts = graph.podcasts.select("podcast", "podcast_id", "audience")
    partners = podcasts.toDF("partner", "similar_podcast_id", "partner_audience")
    undirected = pairs.filter("shared >= 2").toDF(
        "podcast", "partner", "shared_reviewers"
    )
    directed = undirected.union(
        undirected.select("partner", "podcast", "shared_reviewers")
    )
    enriched = skew_join(directed, podcasts, "podcast", "left")
    scored = skew_join(
        enriched, partners, "partner", "left", keys_like=directed
    ).withColumn(
        "similarity",
        expr("shared_reviewers / (audience + partner_audience - shared_reviewers)"),
    )
    order_by = [desc("similarity"), desc("shared_reviewers"), "similar_podcast_id"]
    return top_n_per_group(scored, ["podcast"], order_by, count)


def _sum_shared_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def _build_regular_author_pairs(links: DataFrame) -> DataFrame:
    """Return one (a, b, 1) row, with a < b, per podcast pair and shared regular author."""
    links = links.select("author", "podcast").repartition(
        estimate_partition_count(links), "author"
    )
    return (
        links.join(links.toDF("author", "b").hint("merge"), "author")
        .filter("podcast < b")
        .selectExpr("podcast AS a", "b", "1 AS shared")
    )


def _canonicalise_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    ordered_cols = (
        f"least({left_col}, {right_col}) AS a",
        f"greatest({left_col}, {right_col}) AS b",
    )
    return pairs.filter(f"{left_col} != {right_col}").selectExpr(
        *ordered_cols, "0 AS shared"
    )


class _ProlificAuthorIndex:
    """Bitmap index for counting shared prolific authors without generating all podcast pairs.

    Authors are numbered by ascending degree. Each podcast has its authors as 64-bit masks, plus a
    profile: the author count (`load`), the bitwise OR of all masks (`signature`), and a hash shared
    by podcasts with identical prolific authors (`class`).
    """

    def __init__(self, edges: DataFrame, podcasts: DataFrame, count: int):
        self._count = count
        authors = edges.selectExpr(
            "0 AS everyone", "author_degree", "author"
        ).distinct()
        by_degree = Sequences.of(authors, "everyone", ["author_degree", "author"])
        ranks = (
            by_degree.with_running_total("number", lit(1))
            .rows()
            .select("author", "number")
        )
        self._links = materialize(skew_join(edges, ranks, "author", "left"), "prolific")

        mask = expr("bit_or(shiftleft(1L, int(number % 64)))")
        per_word = self._links.groupBy("podcast", expr("number div 64 AS word"))
        self._masks = per_word.agg(mask.alias("mask"))
        bands = (
            xxhash64(*(F.min(F.hash(lit(k), "number")) for k in band))
            for band in _BANDS
        )
        profiles = self._links.groupBy("podcast").agg(
            F.count("*").alias("load"),
            mask.alias("signature"),
            array(*bands).alias("bands"),
            expr(
                "array(bit_xor(xxhash64(author)), bit_xor(xxhash64(author, 1))) AS class"
            ),
        )
        self._profiles = materialize(profiles.join(podcasts, "podcast"), "profiles")

    def likely_pairs(self) -> DataFrame:
        """Return (a, b, 0) rows pairing each podcast with the representatives of its LSH bands."""
        banded = self._profiles.filter("load >= 2").withColumn("band", explode("bands"))
        representatives = self._first_few(banded, "band").selectExpr(
            "band", "podcast AS leader"
        )
        return _canonicalise_pairs(
            skew_join(banded, materialize(representatives), "band"), "podcast", "leader"
        )

    def candidates(self, thresholds: DataFrame, block_size: int = 500) -> DataFrame:
        """Return distinct (a, b, 0) pairs that could reach a `floor` on prolific authors alone.

        A pair is evaluated at its lowest-degree shared author. Its overlap is bounded by the
        authors `remaining` from that position on (positional filtering) and by the two signatures.
        """
        by_degree_desc = Sequences.of(self._links, "podcast", [desc("number")])
        links = by_degree_desc.with_running_total("remaining", lit(1)).rows()
        links = links.filter("remaining >= 2").selectExpr(
            "podcast",
            "number",
            "remaining",
            f"1 + author_degree div {block_size} AS blocks",
        )
        representatives = self._first_few(self._profiles, "class").selectExpr(
            "podcast", "true AS leads"
        )
        profiles = self._profiles.join(thresholds, "podcast", "left").join(
            representatives, "podcast", "left"
        )
        links = skew_join(
            links, materialize(profiles.fillna(0, "floor")), "podcast", "left"
        )

        # Salt the join key with a block id, so no single task gets all of an author's podcasts.
        profile_struct = "struct(podcast, audience, load, signature, remaining)"
        queries = links.filter("remaining / audience >= floor").selectExpr(
            "number",
            "pmod(xxhash64(podcast), blocks) AS block",
            f"{profile_struct} AS x",
            "floor",
        )
        targets = links.filter("leads").selectExpr(
            "number",
            "explode(sequence(0, blocks - 1)) AS block",
            f"{profile_struct} AS y",
        )
        signature_bound = (
            "(x.load + y.load - bit_count(x.signature ^ y.signature)) div 2"
        )
        bound = f"least(x.remaining, y.remaining, {signature_bound})"
        candidate_pairs = (
            queries.repartition(
                estimate_partition_count(self._links), "number", "block"
            )
            .join(targets.hint("merge"), ["number", "block"])
            .filter(
                f"{bound} >= 2 AND {bound} / (x.audience + y.audience - {bound}) >= floor"
            )
        )
        return _canonicalise_pairs(candidate_pairs, "x.podcast", "y.podcast").distinct()

    def count_in(self, pairs: DataFrame) -> DataFrame:
        """Add the shared prolific author count to `shared` for distinct (a, b, shared) rows."""
        pairs = enriched = materialize(pairs, "pairs")
        for side in "ab":
            profile = self._profiles.selectExpr(
                f"podcast AS {side}",
                f"load AS load_{side}",
                f"signature AS signature_{side}",
            )
            enriched = skew_join(enriched, profile, side, "left", keys_like=pairs)
        overlapping = enriched.filter("signature_a & signature_b != 0").selectExpr(
            "a",
            "b",
            "if(load_a < load_b, a, b) AS podcast",
            "if(load_a < load_b, b, a) AS heavier",
        )
        masks = skew_join(overlapping, self._masks, "podcast", "left")
        lookup = self._masks.selectExpr(
            "xxhash64(podcast, word) AS place", "struct(*) AS other"
        )
        overlap_counts = (
            skew_join(
                masks.selectExpr("*", "xxhash64(heavier, word) AS place"),
                lookup,
                "place",
            )
            .filter("other.podcast = heavier AND other.word = word")
            .selectExpr("a", "b", "bit_count(mask & other.mask)")
        )
        return materialize(_sum_shared_counts(pairs.union(overlap_counts)), "pairs")

    def _first_few(self, profiles: DataFrame, key: str) -> DataFrame:
        """Select representatives: the `count` + 1 podcasts with the smallest audiences per `key`.

        Among podcasts with the same prolific authors, only these can reach a top k on those authors
        alone, since a smaller audience gives a higher similarity. One extra is kept because the
        query podcast itself may be among them.
        """
        return top_n_per_group(
            profiles, [key], ["audience", "podcast_id"], self._count + 1
        )


def similar_podcasts_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar podcasts for each podcast, by audience overlap."""
    return find_similar_podcasts(read_clean_reviews(spark, data_dir))
