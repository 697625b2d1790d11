"""Line-level exact and near-duplicate removal based on edit distance.

Implemented entirely in Spark SQL. Exact duplicates are collapsed first, then a segment index is
probed with hashes from the distinct lines. Only pairs with a matching segment are compared in full.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    first,
    get,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from labourscope.llm.edit_join import (
    alphabet_keys,
    banded_distance,
    encode_latin1,
    code_points,
    may_be_within_distance,
    segment_keys,
    common_affix_lengths,
    tallies,
)
from labourscope.llm.steps import (
    DOCUMENT_KEY,
    wrap_with_document_key,
    broadcast_if_small,
    store,
)
from labourscope.sources.workspace import scratch_folder

MAX_EDITS = 2
MIN_LENGTH = 16
# Index buckets with more lines than this are treated as skewed and salted into slices.
SLICE_LINES = 256
# Candidate groups (`family`) with more lines than this are re-segmented without common affixes.
FAMILY_LINES = 4096
# Growth factor for the number of representatives per bucket in each search round.
_WIDENING = 16
# The diagonal band of the edit distance matrix must fit in a long.
_MOST_EDITS = 30
# Two hashes identify a line. The index stores only the first, since its hits are verified.
_LINE = ["handle", "check"]
_MEMBER = ["first", "tallies", "indexed"]


def deduplicate_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove each line that is within `max_edits` character edits of any earlier line.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_lines`, and the number of
    exact (`n_exact`) and near (`n_near`) duplicates removed. Lines are split on line feeds and
    ordered by `doc_id`, nulls last, then by position. Matching runs against the original input, so
    no two remaining lines are near duplicates.

    Blank lines are always kept. Lines under `min_length` characters are only matched exactly,
    because an edit changes their meaning. A null text stays null and has no lines; long lines are
    compared in full. Texts that share an id are ordered by hash, and rows with the same id and text
    are treated as one document and get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    count_exprs = {
        "n_lines": "array_size(split(row.text, '\\n'))",
        "n_exact": "n_exact",
        "n_near": "array_size(removed) - n_exact",
    }
    return _with_dedup_results(documents, max_edits, min_length).selectExpr(
        "row.doc_id",
        "text",
        *(f"coalesce({sql}, 0L) AS {name}" for name, sql in count_exprs.items()),
    )


def drop_repeated_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Deduplicate lines as in `deduplicate_lines`, preserving all input columns.

    Documents that lose all their non-blank lines are dropped. Already blank documents are kept.
    """
    results = _with_dedup_results(documents, max_edits, min_length)
    all_lines_removed = size("removed") == size(
        F.filter(split("row.text", "\n"), _has_content)
    )
    retained = results.filter(col("removed").isNull() | ~all_lines_removed)
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def find_similar_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return all near-duplicate pairs of distinct lines as `earlier`, `later` and `distance`."""
    with scratch_folder(documents.sparkSession) as folder:
        pairs = _LineIndex(documents, max_edits, min_length, folder).all_links()
        return store(
            pairs.selectExpr(
                "earlier.line AS earlier", "later.line AS later", "distance"
            )
        )


def _has_content(line: Column) -> Column:
    return line.rlike(r"(?U)\S")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its hashes and its global sort key (`place`)."""
    lines = documents.select("doc_id", "text", xxhash64("text").alias("digest")).select(
        "doc_id", "digest", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(_has_content(col("line"))).select(
        "line",
        xxhash64("line").alias("handle"),
        xxhash64(lit(1), "line").alias("check"),
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest", "line_no").alias(
            "place"
        ),
    )


class _LineIndex:
    """Segment index over a corpus's distinct `lines`, each keyed by its `first` occurrence."""

    def __init__(
        self, documents: DataFrame, max_edits: int, min_length: int, folder: str
    ):
        if not 0 <= max_edits <= _MOST_EDITS:
            raise ValueError(f"max_edits must lie between 0 and {_MOST_EDITS}")
        self._max_edits, self._folder = max_edits, folder
        occurrences = _explode_lines(documents)
        self.lines = self._distinct_lines(occurrences, min_length)
        hits = self._probe()
        self._texts = self._texts_of(hits, occurrences)
        self._entries = self._entries_of(hits)

    def all_links(self) -> DataFrame:
        return self._links(self._entries, self._entries, self._crowded(self._entries))

    def followers(self) -> DataFrame:
        """Return the lines that are near duplicates of an earlier line, possibly more than once.

        One match is enough. When buckets are skewed, a line is first compared with the earliest
        line in each bucket, then with progressively more representatives, and exits the search once
        matched. Only unmatched lines are compared with all candidates, so the number of matches
        for a group of near duplicates grows linearly rather than quadratically with its size.
        """
        entries = self._entries
        skewed_buckets = self._crowded(self._entries)
        max_bucket_size = (
            skewed_buckets.agg(F.max("slices")).first()[0] or 0
        ) * SLICE_LINES
        unmatched = entries
        matches = []
        n_representatives = 1
        while n_representatives * _WIDENING < max_bucket_size:
            groups = entries.groupBy(
                "bucket", pmod(xxhash64("first"), lit(n_representatives))
            )
            earliest = groups.agg(F.min(struct("first", "tallies")).alias("leader"))
            representatives = self._store(earliest.select("bucket", "leader.*"))
            matches.append(
                self._links(
                    unmatched, representatives, self._crowded(representatives)
                ).select("later.*")
            )
            unmatched = self._store(
                unmatched.join(
                    broadcast_if_small(matches[-1].select("first")), "first", "anti"
                )
            )
            n_representatives *= _WIDENING
        matches.append(
            self._links(unmatched, entries, skewed_buckets).select("later.*")
        )
        return reduce(DataFrame.union, matches).drop("line")

    def _store(self, df: DataFrame) -> DataFrame:
        return store(df, self._folder)

    def _distinct_lines(self, occurrences: DataFrame, min_length: int) -> DataFrame:
        length = col("length")
        keys = when(
            length >= min_length, segment_keys("bytes", "length", self._max_edits)
        )
        return self._store(
            occurrences.withColumn("length", F.length("line"))
            .withColumn("bytes", encode_latin1(col("line"), length))
            .select(*_LINE, "place", keys.alias("keys"))
            .groupBy(*_LINE)
            .agg(
                F.min("place").alias("first"),
                count("*").alias("copies"),
                first("keys").alias("keys"),
            )
        )

    def _probe(self) -> DataFrame:
        """Return the entries (`key`, `handle`, `indexed`) whose key matches across distinct lines."""
        entries = self.lines.select(
            "handle", posexplode("keys").alias("turn", "key")
        ).select("key", "handle", (col("turn") <= self._max_edits).alias("indexed"))
        # Hash of the only line with this segment, or null if several lines share it.
        singleton_hash = when(count("*") == 1, F.min("handle")).alias("only")
        index = self._store(
            entries.filter("indexed").groupBy("key").agg(singleton_hash)
        )
        hits = entries.join(index.hint("merge"), "key").filter(
            "only IS NULL OR NOT indexed"
        )
        hits = self._store(hits)
        singletons = hits.filter("only IS NOT NULL").selectExpr(
            "key", "only AS handle", "true AS indexed"
        )
        return self._store(hits.drop("only").unionByName(singletons.distinct()))

    def _texts_of(self, hits: DataFrame, occurrences: DataFrame) -> DataFrame:
        """Fetch the text of each line with an index hit from its first occurrence."""
        candidates = self.lines.join(
            broadcast_if_small(hits.select("handle")), "handle", "semi"
        )
        return self._store(
            occurrences.withColumnRenamed("place", "first")
            .join(
                broadcast_if_small(self._store(candidates.select("first"))),
                "first",
                "semi",
            )
            .distinct()
            .withColumn("codes", code_points(col("line")))
            .withColumn("classes", alphabet_keys(col("codes"), self._max_edits))
            .withColumn("tallies", tallies(col("codes")))
            .drop("codes")
        )

    def _entries_of(self, hits: DataFrame) -> DataFrame:
        """Assign each line a `bucket` and the buckets to probe (`sought`) per candidate group.

        A candidate group (`family`) shares a segment key and a character class. Its indexed
        segments and its probes use separate buckets, since two probes never need to be compared.
        """
        enriched_hits = hits.join(
            broadcast_if_small(self._texts.drop("check", "line")), "handle"
        )
        members = enriched_hits.withColumn("class", explode("classes")).selectExpr(
            "xxhash64(key, class) AS family", *_MEMBER
        )
        segment_bucket = "xxhash64(family, true)"
        probe_bucket = "xxhash64(family, false)"
        return self._parted_by_cores(self._store(members)).selectExpr(
            "first",
            "tallies",
            f"IF(indexed, {segment_bucket}, {probe_bucket}) AS bucket",
            f"IF(indexed, array({segment_bucket}, {probe_bucket}), array({segment_bucket})) AS sought",
        )

    def _parted_by_cores(self, members: DataFrame) -> DataFrame:
        """Split large candidate groups by `core` segments, if that more than halves their pairs.

        A line's core is what remains after stripping the group's common prefix and suffix, such as
        a template's field. Near duplicates have similar cores, so they share at least one subgroup.
        """
        sizes = members.groupBy("family").agg(count("*").alias("size"))
        large_groups = self._store(sizes.filter(col("size") > FAMILY_LINES))
        if large_groups.isEmpty():
            return members
        texts = broadcast_if_small(self._texts.select("first", "line"))
        lines = members.join(broadcast_if_small(large_groups), "family").join(
            texts, "first"
        )
        affixes = lines.groupBy("family", "size").agg(
            *common_affix_lengths(col("line"))
        )
        affixes = self._store(affixes.filter("head + tail > 0"))
        keys = array_distinct(segment_keys("bytes", "length", self._max_edits))
        rekeyed = self._store(
            members.join(broadcast_if_small(affixes), "family")
            .join(texts, "first")
            .withColumn("length", expr("length(line) - head - tail"))
            .withColumn("core", expr("substring(line, head + 1, length)"))
            .withColumn("bytes", encode_latin1(col("core"), col("length")))
            .select("family", "size", *_MEMBER, keys.alias("keys"))
        ).withColumn("key", explode("keys"))
        subgroup_sizes = rekeyed.groupBy("family", "size", "key").count()
        pair_ratios = subgroup_sizes.groupBy("family").agg(
            expr("sum(pow(count / size, 2)) AS share_left")
        )
        groups_to_split = broadcast_if_small(
            self._store(pair_ratios.filter("share_left < 0.5").select("family"))
        )
        subgroups = rekeyed.join(groups_to_split, "family").selectExpr(
            "xxhash64(family, key)", *_MEMBER
        )
        return self._store(
            members.join(groups_to_split, "family", "anti").union(subgroups)
        )

    def _crowded(self, entries: DataFrame) -> DataFrame:
        n_slices = ceil(count("*") / SLICE_LINES).alias("slices")
        return self._store(entries.groupBy("bucket").agg(n_slices).filter("slices > 1"))

    def _links(
        self, queries: DataFrame, candidates: DataFrame, skewed_buckets: DataFrame
    ) -> DataFrame:
        """Return verified near-duplicate pairs between `queries` and earlier `candidates`."""
        skewed_buckets = broadcast_if_small(skewed_buckets)

        def add_salt(entries: DataFrame, side: str, salt_expr: str) -> DataFrame:
            with_slices = entries.join(skewed_buckets, "bucket", "left").fillna(
                {"slices": 1}
            )
            return with_slices.selectExpr(
                "bucket", f"{salt_expr} AS slice", f"(first, tallies) AS {side}"
            )

        lookups = queries.withColumn("bucket", explode("sought"))
        later = add_salt(lookups, "later", "explode(sequence(0L, slices - 1))")
        earlier = add_salt(candidates, "earlier", "pmod(xxhash64(first, 0), slices)")
        pairs = (
            later.join(earlier.hint("merge"), ["bucket", "slice"])
            .filter(
                may_be_within_distance(
                    col("earlier.tallies"), col("later.tallies"), self._max_edits
                )
            )
            .filter("earlier.first < later.first")
            .selectExpr("earlier.first AS one", "later.first AS other")
        )
        return self._verified(self._store(pairs.distinct()))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        line_struct = struct("first", *_LINE, "line").alias("about")
        texts = broadcast_if_small(self._texts.select("first", line_struct))
        text_pairs = pairs.join(texts.toDF("one", "earlier"), "one")
        text_pairs = text_pairs.join(texts.toDF("other", "later"), "other").hint(
            "rebalance"
        )
        earlier = col("earlier.line")
        later = col("later.line")
        later_is_longer = F.length(later) > F.length(earlier)
        ordered_pair = struct(
            code_points(when(later_is_longer, later).otherwise(earlier)).alias(
                "longer"
            ),
            code_points(when(later_is_longer, earlier).otherwise(later)).alias(
                "shorter"
            ),
        )
        # A single-element array makes Spark split the lines and compute each distance only once.
        distance = transform(
            array(ordered_pair),
            lambda pair: banded_distance(pair.longer, pair.shorter, self._max_edits),
        )
        scored_pairs = text_pairs.select(
            "earlier", "later", explode(distance).alias("distance")
        )
        return self._store(scored_pairs.filter(col("distance") <= self._max_edits))


def _with_dedup_results(
    documents: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return each input `row` with its `removed` line numbers, `n_exact` and deduplicated `text`."""
    with scratch_folder(documents.sparkSession) as folder:
        index = _LineIndex(documents, max_edits, min_length, folder)
        # Keep only a line's first occurrence, or none if it is a near duplicate of an earlier line.
        exact_duplicates = index.lines.filter("copies > 1").selectExpr(
            "first", *_LINE, "false AS follows"
        )
        duplicates = exact_duplicates.unionByName(
            index.followers().withColumn("follows", lit(True))
        )
        duplicates = duplicates.groupBy("first", *_LINE).agg(
            F.max("follows").alias("follows")
        )
        removals = store(
            _explode_lines(documents)
            .join(broadcast_if_small(store(duplicates, folder)), _LINE)
            .filter("follows OR place != first")
            .groupBy(xxhash64("place.doc_id").alias("owner"), "place.digest")
            .agg(
                expr("collect_set((place.line_no, place != first AS is_copy)) AS marks")
            )
            .selectExpr(
                *DOCUMENT_KEY,
                "marks.line_no AS removed",
                "size(filter(marks, mark -> mark.is_copy)) AS n_exact",
            )
        )

    def join_retained_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return concat_ws(
            "\n", transform(line_numbers, lambda line_no: get(lines, line_no))
        )

    deduplicated_text = transform(array(split("row.text", "\n")), join_retained_lines)[
        0
    ]
    text = when(col("removed").isNull(), col("row.text")).otherwise(deduplicated_text)
    results = wrap_with_document_key(documents).join(
        broadcast_if_small(removals), DOCUMENT_KEY, "left"
    )
    return results.withColumn("text", text)
