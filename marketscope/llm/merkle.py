"""Merkle tree document fingerprints, implemented with built-in Spark functions.

The leaves are paragraphs, delimited by line feeds. Paragraphs are grouped into sections, and sections under a single
root. Equal roots imply equal texts. When roots differ, only the differing sections need to be compared.

Sections use content-defined chunking: a section ends at an empty paragraph, or at one whose checksum is divisible by
the target section length. Inserting a paragraph therefore changes its own section and leaves later ones unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bind_variable(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), body)[0]


def _hash_node(node_type: str, content: Column) -> Column:
    """Hash ``content`` prefixed with its node type, so a paragraph cannot collide with a section or a root."""
    return F.sha2(F.concat_ws(":", F.lit(node_type), content), 256)


def build_merkle_tree(text: Column, section_paragraphs: int = 8) -> Column:
    """Build a text's Merkle tree: a ``root`` hash and ``sections``, each with a ``hash`` and ``paragraphs``.

    Each paragraph has a ``hash``, a zero-based ``number`` and a ``size`` in code points, plus one for its terminator.
    Null is treated as the empty text, which has one empty paragraph.
    """

    def build_leaf(paragraph: Column, index: Column) -> Column:
        return F.struct(
            _hash_node("paragraph", paragraph).alias("hash"),
            index.alias("number"),
            (F.length(paragraph) + 1).alias("size"),
            (F.crc32(paragraph.cast("binary")) % section_paragraphs == 0).alias(
                "closes"
            ),
        )

    def group_into_sections(leaves: Column) -> Column:
        section_ends = F.filter(
            leaves, lambda leaf: leaf["closes"] | (leaf["number"] == F.size(leaves) - 1)
        )["number"]

        def split_at(boundaries: Column) -> Column:
            def slice_section(end: Column, index: Column) -> Column:
                previous_end = F.coalesce(F.get(boundaries, index - 1), F.lit(-1))
                return F.transform(
                    F.sequence(previous_end + 1, end), lambda i: leaves[i]
                )

            return F.transform(boundaries, slice_section)

        return _bind_variable(section_ends, split_at)

    def build_section(leaves: Column) -> Column:
        return F.struct(
            _hash_node("section", leaves["hash"]).alias("hash"),
            leaves.alias("paragraphs"),
        )

    def build_root(sections: Column) -> Column:
        return F.struct(
            _hash_node("root", sections["hash"]).alias("root"),
            sections.alias("sections"),
        )

    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\\n"), build_leaf)
    return _bind_variable(
        F.transform(_bind_variable(paragraphs, group_into_sections), build_section),
        build_root,
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of two trees' text that is in shared paragraphs, from 0 to 1.

    Paragraphs are compared as multisets, regardless of position. Equal roots short-circuit to 1.
    """

    def get_signed_leaves(tree: Column, sign: int) -> Column:
        leaves = F.flatten(tree["sections"]["paragraphs"])
        return F.transform(
            leaves,
            lambda leaf: F.struct(
                leaf["hash"].alias("hash"), (leaf["size"] * sign).alias("size")
            ),
        )

    def make_acc(
        last_hash: Column, unmatched: Column, shared: Column, total: Column
    ) -> Column:
        sums = {"unmatched": unmatched, "shared": shared, "total": total}
        return F.struct(
            last_hash.alias("hash"),
            *[value.cast("long").alias(name) for name, value in sums.items()]
        )

    def merge(acc: Column, leaf: Column) -> Column:
        # For equal hashes, left leaves sort first, and each right leaf then consumes one unmatched left leaf.
        unmatched = F.when(acc["hash"] == leaf["hash"], acc["unmatched"]).otherwise(0)
        matched_size = F.when(
            (leaf["size"] > 0) & (unmatched > 0), leaf["size"]
        ).otherwise(0)
        return make_acc(
            leaf["hash"],
            unmatched - leaf["size"],
            acc["shared"] + matched_size,
            acc["total"] + F.abs(leaf["size"]),
        )

    leaves = F.sort_array(
        F.concat(get_signed_leaves(left, -1), get_signed_leaves(right, 1))
    )
    similarity = F.aggregate(
        leaves,
        make_acc(*map(F.lit, ("", 0, 0, 0))),
        merge,
        lambda acc: 2 * acc["shared"] / acc["total"],
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(similarity)


def find_first_difference(left: Column, right: Column) -> Column:
    """Return the zero-based ``section`` and ``paragraph`` where two trees first differ, or null for equal roots.

    Only the first differing section is inspected. If one text is a prefix of the other, the result is the first extra
    paragraph of the longer text.
    """

    def find_first_mismatch(hashes: list[Column]) -> Column:
        return (
            F.array_position(F.zip_with(*hashes, lambda a, b: a.eqNullSafe(b)), False)
            - 1
        ).cast("int")

    def locate_paragraph(section: Column) -> Column:
        leaf_hashes = [
            F.get(tree["sections"], section)["paragraphs"]["hash"]
            for tree in (left, right)
        ]
        offset = F.size(F.flatten(F.slice(left["sections"]["paragraphs"], 1, section)))
        paragraph = offset + find_first_mismatch(
            [F.coalesce(hashes, F.array()) for hashes in leaf_hashes]
        )
        return F.struct(section.alias("section"), paragraph.alias("paragraph"))

    section_hashes = [tree["sections"]["hash"] for tree in (left, right)]
    return F.when(
        left["root"] != right["root"],
        _bind_variable(find_first_mismatch(section_hashes), locate_paragraph),
    )


def fingerprint_documents(docs: DataFrame, section_paragraphs: int = 8) -> DataFrame:
    """Return each row's ``doc_id``, the Merkle ``tree`` of its text and the root hash as ``fingerprint``.

    Requires no shuffle. Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    trees = docs.select(
        "doc_id", build_merkle_tree(F.col("text"), section_paragraphs).alias("tree")
    )
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two materialized fingerprint tables by ``doc_id``, without reading the texts.

    Returns ``doc_id``, ``change``, ``section``, ``paragraph`` and ``size`` for each paragraph present in only one
    version (``removed`` or ``added``), numbered within that version. Equal roots are pruned first, then equal sections.
    Paragraphs that only moved between the remaining sections are not reported. A document present on only one side is
    reported as entirely added or removed. Ids are compared null-safely, and rows that share an id are combined.
    """

    def drop_matching(sides: list[DataFrame]) -> list[DataFrame]:
        def anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
            right_keys = right.select(
                F.col("doc_id").alias("other_id"), F.col("hash").alias("other_hash")
            )
            condition = F.col("doc_id").eqNullSafe(F.col("other_id")) & (
                F.col("hash") == F.col("other_hash")
            )
            return left.join(right_keys, condition, "left_anti")

        return [anti_join(*sides), anti_join(*reversed(sides))]

    roots = drop_matching(
        [
            side.select("doc_id", F.col("tree.root").alias("hash"), "tree.sections")
            for side in (old, new)
        ]
    )
    exploded = [
        side.select("doc_id", F.posexplode("sections").alias("section", "node"))
        for side in roots
    ]
    sections = drop_matching(
        [side.select("doc_id", "section", "node.*") for side in exploded]
    )
    removed, added = drop_matching(
        [side.select("doc_id", "section", F.inline("paragraphs")) for side in sections]
    )
    edits = removed.withColumn("change", F.lit("removed")).unionByName(
        added.withColumn("change", F.lit("added"))
    )
    return edits.select(
        "doc_id", "change", "section", F.col("number").alias("paragraph"), "size"
    )
