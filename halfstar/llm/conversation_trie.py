"""The trie of the prefixes that conversations share, which tells what a prefix cache or tree attention would save.

A conversation may be a *fork*: the head of a base conversation followed by a suffix of its own. Texts are read once
and replaced by references. Heads and suffixes are fingerprinted separately, and a fork's prefixes are products of
the two, so no rebuilt text ever exists. No step walks the trie, so its depth does not add to the number of jobs.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.digests import compute_id_digests
from halfstar.llm.staging import Sieve, store
from halfstar.llm.turn_monoid import TurnMonoid
from halfstar.operators.ordering import with_position
from halfstar.operators.reshape import union_all
from halfstar.sources.scratch import drop_materialized


@dataclass(frozen=True)
class PrefixTrie:
    """A node is named by `conv_id`, the least of the conversations that start with it, and its `depth`.

    `nodes` also has `parent_conv_id` (null for the root), `n_convs`, `n_children`, the `n_leaves` of the subtree,
    and its `saved_tokens`: the words of each node's last text, for every conversation there but one.
    `ends` has each conversation as a `member` of the node at which it ends.
    """

    nodes: DataFrame
    ends: DataFrame

    def report(self) -> DataFrame:
        """The nodes with `ends_sha256`, the digest of the ascending, comma-separated ids that end at each."""
        digests = compute_id_digests(self.ends, ["conv_id", "depth"], "member")
        nodes = self.nodes.join(digests, ["conv_id", "depth"], "left")
        return nodes.select(
            *self.nodes.columns,
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )


def build_prefix_trie(
    turns: DataFrame, forks: DataFrame | None = None, monoid: TurnMonoid = TurnMonoid()
) -> PrefixTrie:
    """The trie of `turns` (`conv_id`, `turn`, `role`, `text`), with a root that has no text.

    A row of `forks` (`conv_id`, `base_id`, `n_replaced`) replaces that many first turns of a conversation by as
    many original turns of the base, or by all that it has: none if it is null or absent. A null or negative number
    replaces nothing. Of several rows for one conversation the least counts.

    A null role or text is empty. Turns are ordered by `turn`, null first, then by role and text; repeated rows are
    repeated turns. Rows without `conv_id` and other columns are ignored, and an empty table has no nodes.
    Words are split at ASCII white space. Should fingerprints collide, the work is redone with wider ones.
    """
    references = _hash_turns(turns)
    conversations = _resolve_conversations(references, forks)
    while True:
        members = _expand_prefixes(references, conversations, monoid)
        groups = members.groupBy("node", "parent", "reference")
        groups = store(
            groups.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
        )
        # If the members of every node agree on their parent and their last turn, by induction they agree on all turns.
        if groups.groupBy("node").count().filter("count > 1").isEmpty():
            break
        drop_materialized(members, groups)
        monoid = replace(monoid, n_lanes=2 * monoid.n_lanes)

    ends = (
        members.filter("is_end")
        .selectExpr("node", "conv_id AS member")
        .join(groups, "node")
    )
    trie = PrefixTrie(
        _aggregate_nodes(groups, members),
        store(ends.selectExpr("conv_id", "node.n_turns AS depth", "member")),
    )
    drop_materialized(references, conversations, members, groups)
    return trie


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Each turn's `conv_id`, `position` in the whole table, `n_words`, and `reference`: the SHA-256 of its content."""
    turns = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id)",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        "xxhash64(conv_id, turn) AS slot",
    )
    tied = Sieve.of(turns.groupBy("slot").count().filter("count > 1"), "slot")
    described = store(
        tied.flag(turns, "slot", "may_be_tied").selectExpr(
            "conv_id",
            "turn",
            "if(may_be_tied, struct(role, text), NULL) AS tie_break",
            "monotonically_increasing_id() AS copy",
            "unhex(sha2(concat(octet_length(role), ':', role, text), 256)) AS reference",
            r"regexp_count(text, r'[^\x20\x09-\x0D]+') AS n_words",
        )
    )
    ordered = with_position(described, ["conv_id", "turn", "tie_break", "copy"])
    references = store(ordered.select("conv_id", "position", "reference", "n_words"))
    drop_materialized(described)
    return references


def _resolve_conversations(references: DataFrame, forks: DataFrame | None) -> DataFrame:
    """Per `conv_id`: where in `references` its head and its suffix begin, the head's length, and `n_turns` in all."""
    spans = store(
        references.groupBy("conv_id").agg(
            F.min("position").alias("first"), F.count("*").alias("length")
        )
    )
    if forks is None:
        forks = spans.selectExpr(
            "conv_id", "conv_id AS base_id", "0 AS n_replaced"
        ).limit(0)
    forks = forks.groupBy("conv_id").agg(
        F.min(F.struct("base_id", "n_replaced")).alias("fork")
    )
    forked = spans.join(forks, "conv_id", "left").selectExpr(
        "*", "fork.base_id", "greatest(fork.n_replaced, 0) AS n"
    )
    bases = spans.selectExpr(
        "conv_id AS base_id", "first AS head_first", "length AS base_length"
    )
    conversations = store(
        forked.join(bases, "base_id", "left").selectExpr(
            "conv_id",
            "head_first",
            "least(n, zeroifnull(base_length)) AS head_length",
            "first + least(n, length) AS suffix_first",
            "head_length + greatest(length - n, 0) AS n_turns",
        )
    )
    drop_materialized(spans)
    return conversations


def _expand_prefixes(
    references: DataFrame, conversations: DataFrame, monoid: TurnMonoid
) -> DataFrame:
    """A row per `conv_id` and prefix: the products `node` and `parent`, the last turn's `reference`, and `is_end`."""
    forked = conversations.filter("head_length > 0")
    head_indexes = F.expr("explode(sequence(0, head_length - 1)) AS index")
    heads = (
        forked.groupBy("head_first")
        .agg(F.max("head_length").alias("head_length"))
        .select("*", head_indexes)
    )
    heads = heads.withColumn("position", F.expr("head_first + index")).join(
        references, "position"
    )
    suffixes = references.join(conversations, "conv_id").withColumn(
        "index", F.expr("position - suffix_first")
    )
    turns = union_all(
        rows.selectExpr(
            f"{is_head} AS is_head",
            f"{owner} AS owner",
            "index",
            "reference",
            "n_words",
        )
        for rows, is_head, owner in (
            (heads, True, "head_first"),
            (suffixes.filter("index >= 0"), False, "conv_id"),
        )
    )
    turns = turns.withColumn("turn", monoid.of_turn("reference", "n_words")).drop(
        "n_words"
    )
    products = monoid.with_products_before(turns, "is_head", "owner")

    heads = products.filter("is_head").withColumnsRenamed(
        {"owner": "head_first", "before": "parent"}
    )
    heads = heads.withColumn("node", monoid.combine("parent", "turn"))
    in_heads = store(
        forked.select("*", head_indexes).join(heads, ["head_first", "index"])
    )
    whole_heads = in_heads.filter("index = head_length - 1").selectExpr(
        "conv_id", "node AS head"
    )
    starts = store(
        conversations.join(whole_heads, "conv_id", "left").select(
            "conv_id", "n_turns", "head"
        )
    )
    in_suffixes = (
        products.filter("NOT is_head")
        .join(starts, F.expr("owner = conv_id"))
        .withColumn("head", F.coalesce("head", monoid.identity()))
        .withColumn("parent", monoid.combine("head", "before"))
        .withColumn("node", monoid.combine("parent", "turn"))
    )
    members = union_all(
        [in_heads, in_suffixes, conversations.withColumn("node", monoid.identity())]
    )
    members = store(
        members.selectExpr(
            "conv_id", "node", "parent", "reference", "node.n_turns = n_turns AS is_end"
        )
    )
    drop_materialized(products, in_heads, starts)
    return members


def _aggregate_nodes(groups: DataFrame, members: DataFrame) -> DataFrame:
    """The nodes with their subtree sums.

    A conversation *leads* the nodes that bear its id, which are the last ones of its path. It thus saves exactly
    the words before those and leads at most one leaf, so a subtree's sums are sums over the members of its top.
    """
    words_before = F.zeroifnull("parent.n_words")
    children = groups.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = store(
        groups.join(children, "node", "left")
        .fillna({"n_children": 0})
        .drop("reference")
    )
    led = nodes.select(
        "conv_id",
        words_before.alias("n_saved"),
        (F.col("n_children") == 0).alias("leads_leaf"),
    )
    whole = members.filter("is_end").select(
        "conv_id", F.col("node.n_words").alias("n_saved")
    )
    shares = union_all([led, whole]).groupBy("conv_id")
    shares = store(
        shares.agg(
            F.min("n_saved").alias("n_saved"),
            F.bool_or("leads_leaf").alias("leads_leaf"),
        )
    )
    subtrees = members.join(shares, "conv_id").groupBy("node")
    subtrees = subtrees.agg(
        F.count_if("leads_leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("n_saved") - words_before, F.lit(0))).alias(
            "saved_tokens"
        ),
    )
    parents = groups.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    described = (
        nodes.join(subtrees, "node")
        .join(parents, "parent", "left")
        .withColumn("depth", F.col("node.n_turns"))
    )
    columns = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    described = store(described.select(*columns))
    drop_materialized(nodes, shares)
    return described
