"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Signatures are computed map-side, and identical texts are collapsed into one node.
2. Nodes are shuffled by band hash. The smallest node in a bucket is its hub.
3. A text is shuffled once per distinct hub of its shared buckets, not once per band. Most texts
   share no bucket and are not shuffled at all.
4. Each pair is verified exactly once, on its full shingle sets, at the hub of its first shared
   bucket. Hubs with many or long texts are split into blocks, with one task per pair of blocks.

Bucket sizes are not capped and pairs are never materialized. Large groups of near-duplicates also
avoid all-pairs comparison. Their texts are first compared with the hub only, and those similar
enough form a core, whose internal pairs need no verification. For clustering, a link to the hub
is sufficient. For counting links, members must be within half the allowed Jaccard distance, so
that the triangle inequality guarantees a link between any two. Only pairs with a text outside
the core remain to be verified, and that work is distributed evenly across executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    map_values,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from brickyield.llm.batches import map_texts, sanitize_text
from brickyield.llm.bloom import BloomFilter
from brickyield.llm.jaccard_tiles import (
    TILE_RESULT_SCHEMA,
    find_core_members,
    verify_tile,
)
from brickyield.llm.minhash import Banding, hash_shingles
from brickyield.llm.selection import first_document_per_key, id_sort_key, text_digest
from brickyield.operators.components import connected_components
from brickyield.operators.joins import lookup_join
from brickyield.schemas import LONG, build_schema
from brickyield.sources.scratch import materialize, materialized
from brickyield.sources.tables import empty_table

_CORE_MEMBER = build_schema(node=LONG, copies=LONG, core=LONG)


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    A class is a connected component of linked documents. Identical texts, including duplicate
    rows, are always linked, as are all texts without words. A text shorter than `width` words is
    linked only to texts with the same words. There are no false positives.

    Attributes:
        recall: Probability of finding a pair exactly at the threshold. It rises steeply with
            similarity.
        max_hashes: Maximum signature length. More hashes mean fewer candidates to verify.
        block_texts: Target number of texts in each block of a hub.
        block_bytes: Target text size per block, in bytes.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 144
    block_texts: int = 1024
    block_bytes: int = 4 << 20

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `class_id`, `class_size`, `n_links` and `n_text_links` per document.

        `class_id` is the smallest id in the class. `n_links` counts the other documents linked to
        this one, and `n_text_links` counts their distinct texts, excluding this document's text.
        """
        signatures = self._signed(documents)
        class_members = self._grouped(documents, signatures, (1 + self.threshold) / 2)
        return signatures.join(class_members, "digest", "left").select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
            *(
                coalesce(name, lit(0)).alias(name)
                for name in ("n_links", "n_text_links")
            ),
        )

    def drop_near_copies(self, documents: DataFrame) -> DataFrame:
        """Keep only the row with the smallest id in each class, with all columns unchanged."""
        class_members = self._grouped(
            documents, self._signed(documents), self.threshold
        )
        is_candidate = BloomFilter.of(class_members, "digest").might_contain(
            text_digest()
        )
        keys_to_drop = class_members.filter(~col("stays")).select(
            col("digest").alias("key")
        )
        first_per_digest = first_document_per_key(
            documents.filter(is_candidate), text_digest()
        )
        deduplicated = first_per_digest.join(keys_to_drop, "key", "left_anti").select(
            "document.*"
        )
        return documents.filter(~is_candidate).union(deduplicated)

    @property
    def banding(self) -> Banding:
        """The LSH band and row counts that achieve the target recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)

    def _signed(self, documents: DataFrame) -> DataFrame:
        banding, width = self.banding, self.width
        bands = map_texts(
            lambda texts: banding.band_hashes(*hash_shingles(texts, width)),
            "array<long>",
        )
        size = octet_length(sanitize_text()).alias("bytes")
        digest = text_digest().alias("digest")
        return materialize(
            documents.select("doc_id", digest, size, bands.alias("bands"))
        )

    def _grouped(
        self, documents: DataFrame, signatures: DataFrame, core_threshold: float
    ) -> DataFrame:
        """Return the class and link counts of each distinct text in a multi-document class.

        `core_threshold` is the minimum similarity to a skewed hub for a text to join its core.
        """
        distinct_texts = signatures.groupBy("digest").agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("doc_id"),
            *(first(name).alias(name) for name in ("bytes", "bands")),
        )
        nodes = materialize(
            distinct_texts.withColumn("node", monotonically_increasing_id())
        )
        with materialized(
            _join_texts(self._candidates(nodes), documents)
        ) as candidates:
            cores = self._cores(candidates, core_threshold)
            verified = materialize(
                self._verified(candidates, cores).union(_intra_core_links(cores))
            )
        link_counts = verified.groupBy("node").agg(
            F.sum("linked_documents").alias("others"),
            F.sum("linked_texts").alias("n_text_links"),
        )
        components = connected_components(verified.select("node", "neighbour"))
        members = materialize(
            nodes.drop("bytes", "bands")
            .join(link_counts, "node", "left")
            .join(components, "node", "left")
            .filter(col("component").isNotNull() | (col("copies") > 1))
            .withColumn("component", coalesce("component", "node"))
        )
        classes = members.groupBy("component").agg(
            F.min(id_sort_key("doc_id", "digest")).alias("first"),
            F.sum("copies").alias("class_size"),
        )
        return materialize(
            lookup_join(members, classes, ["component"]).select(
                "digest",
                col("first.doc_id").alias("class_id"),
                "class_size",
                (coalesce("others", lit(0)) + col("copies") - 1).alias("n_links"),
                "n_text_links",
                (col("digest") == col("first.digest")).alias("stays"),
            )
        )

    def _candidates(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes that share an LSH bucket with another node.

        `hubs` holds a node's hub for each band, and `hosts` the distinct hubs of its shared buckets.
        """
        node_bands = nodes.select("node", posexplode("bands").alias("band", "bucket"))
        buckets = node_bands.groupBy("bucket").agg(
            F.min("node").alias("hub"), F.count("*").alias("n")
        )
        shared = materialize(buckets.filter(col("n") > 1).drop("n"))
        may_be_shared = BloomFilter.of(shared, "bucket").might_contain("bucket")
        hub_by_band = map_from_entries(collect_list(struct("band", "hub"))).alias(
            "by_band"
        )
        node_hubs = (
            node_bands.filter(may_be_shared)
            .join(shared, "bucket")
            .groupBy("node")
            .agg(hub_by_band)
        )

        by_band = col("by_band")
        hubs = array(
            *(coalesce(by_band[band], "node") for band in range(self.banding.bands))
        )
        distinct_hubs = array_distinct(map_values(by_band))
        node_hubs = node_hubs.select(
            "node", hubs.alias("hubs"), distinct_hubs.alias("hosts")
        )
        return materialize(
            nodes.select("node", "digest", "copies", "bytes").join(node_hubs, "node")
        )

    def _cores(self, candidates: DataFrame, core_threshold: float) -> DataFrame:
        """Return nodes whose similarity to their lowest-id skewed hub is at least `core_threshold`.

        A hub is skewed if its texts need more than one block.
        """
        node_hubs = candidates.select("node", "bytes", explode("hosts").alias("hub"))
        num_blocks = self._blocks(F.count("*"), F.sum("bytes")).alias("blocks")
        skewed_hubs = materialize(
            node_hubs.groupBy("hub").agg(num_blocks).filter(col("blocks") > 1)
        )
        if skewed_hubs.isEmpty():
            return empty_table(candidates.sparkSession, _CORE_MEMBER)

        min_hub = F.min(struct("hub", "blocks")).alias("smallest")
        assigned_hubs = node_hubs.join(skewed_hubs, "hub").groupBy("node").agg(min_hub)
        members = assigned_hubs.select("node", "smallest.*").select(
            "node", "hub", _hash_block_id(col("blocks")), lit(False).alias("is_centre")
        )
        centres = skewed_hubs.select(
            "hub", "hub", _explode_range(col("blocks")), lit(True)
        )
        block_rows = members.union(centres).join(
            candidates.select("node", "copies", "text"), "node"
        )
        width = self.width
        return materialize(
            block_rows.groupBy("hub", "block").applyInArrow(
                lambda block: find_core_members(block, width, core_threshold),
                _CORE_MEMBER,
            )
        )

    def _verified(self, candidates: DataFrame, cores: DataFrame) -> DataFrame:
        """Verify candidate pairs and return the link counts and edges from every tile.

        A hub's largest (main) core gets its own blocks, numbered after the residual blocks that
        hold the remaining texts. Main core blocks are paired only with residual blocks.
        """
        candidates = candidates.join(cores.drop("copies"), "node", "left")
        node_hubs = candidates.select(
            "node", "core", "bytes", explode("hosts").alias("hub")
        )
        layouts = lookup_join(node_hubs, self._hub_layouts(node_hubs), ["hub"]).groupBy(
            "node"
        )
        layouts = layouts.agg(
            collect_list(struct("hub", "main", "loose", "settled")).alias("plan")
        )

        num_residual = col("loose")
        num_core = col("settled")
        in_main_core = col("core") == col("main")
        block = when(in_main_core, num_residual + _hash_block_id(num_core)).otherwise(
            _hash_block_id(num_residual)
        )
        num_tiles = when(in_main_core, num_residual).otherwise(num_residual + num_core)
        tile_rows = (
            candidates.join(layouts, "node")
            .select("node", "core", "copies", "text", "hubs", inline("plan"))
            .filter(num_tiles > 0)
            .withColumns({"block": block, "other": _explode_range(num_tiles)})
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
        )
        width, threshold = self.width, self.threshold
        return tile_rows.groupBy("hub", "low", "high").applyInArrow(
            lambda tile: verify_tile(tile, width, threshold), TILE_RESULT_SCHEMA
        )

    def _hub_layouts(self, node_hubs: DataFrame) -> DataFrame:
        """Return each `hub` with its largest core (`main`) and its block counts.

        `settled` is the number of main core blocks, and `loose` is the number of residual blocks.
        """
        core_sizes = node_hubs.groupBy("hub", "core").agg(
            F.count("*").alias("texts"), F.sum("bytes").alias("bytes")
        )
        main_core = F.max(when(isnotnull("core"), struct("texts", "bytes", "core")))
        texts, size = (coalesce(main_core[name], lit(0)) for name in ("texts", "bytes"))
        return core_sizes.groupBy("hub").agg(
            main_core.core.alias("main"),
            self._blocks(texts, size).alias("settled"),
            self._blocks(F.sum("texts") - texts, F.sum("bytes") - size).alias("loose"),
        )

    def _blocks(self, texts: Column, size: Column) -> Column:
        return least(
            ceil(greatest(texts / self.block_texts, size / self.block_bytes)), texts
        )


def _join_texts(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Join candidates to their `text`. A Bloom filter drops most other texts before the shuffle."""
    texts = documents.select(
        text_digest().alias("digest"), sanitize_text().alias("text")
    )
    may_be_candidate = BloomFilter.of(candidates, "digest").might_contain("digest")
    return candidates.join(
        texts.filter(may_be_candidate).dropDuplicates(["digest"]), "digest"
    )


def _intra_core_links(cores: DataFrame) -> DataFrame:
    """Return edges and link counts for the pairs within each core, in tile result column order."""
    totals = cores.groupBy("core").agg(
        F.count("*").alias("texts"), F.sum("copies").alias("total")
    )
    with_totals = lookup_join(cores, totals, ["core"])
    return with_totals.select(
        "node", "core", col("texts") - 1, col("total") - col("copies")
    )


def _hash_block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks).alias("block")


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))
