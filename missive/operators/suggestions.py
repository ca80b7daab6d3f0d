"""Recipients that a sender probably forgot, learnt from earlier lists.

Whoever is added to a list as an afterthought stands last. From each earlier
list the model learns how often an address came last given who sent it, who came
first and who else was on it. Such a rule counts one address against the others of its list,
so a list of thousands gives thousands of rules, not millions of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from missive.functions import addresses as A
from missive.operators.ingest import all_entries

RULES_PER_CLUE = 20  # likeliest last recipients that the model keeps for each clue


def _clues(lists: DataFrame, members: Column) -> DataFrame:
    """``lists`` with a row for each clue: the sender, the first recipient and
    every one of ``members``."""
    clue = lambda kind, address: F.struct(F.lit(kind).alias("kind"), address.alias("address"))
    return lists.withColumn("clue", F.explode(F.concat(
        F.array(clue("sender", F.col("sender")), clue("first", F.get(members, F.lit(0)))),
        F.transform(F.array_distinct(members), lambda member: clue("member", member)))))


def learn_last_recipients(lists: DataFrame) -> DataFrame:
    """(clue, suggested, chance) from ``lists`` (path, sender, recipients), each
    with the recipients in order."""
    before = F.slice("recipients", 1, F.size("recipients") - 1)
    counted = (_clues(lists.select("sender", "recipients", F.element_at("recipients", -1).alias("suggested")), before)
               .groupBy("clue", "suggested").agg(F.count("*").alias("n")))
    totals = counted.groupBy("clue").agg(F.sum("n").alias("total"))
    best = F.row_number().over(Window.partitionBy("clue").orderBy(F.desc("n"), "suggested"))
    # One list is little evidence, so the chance is of one more list than was seen.
    return (counted.withColumn("at", best).filter(F.col("at") <= RULES_PER_CLUE).join(totals, "clue")
            .select("clue", "suggested", (F.col("n") / (F.col("total") + 1)).alias("chance")))


def suggest_recipients(lists: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """(path, suggested): up to ``k`` addresses likely to be missing from each of
    ``lists`` (path, sender, recipients), likeliest first.

    The clues' chances are combined as if each could be right on its own.
    """
    scored = (_clues(lists, F.col("recipients")).select("path", "clue").join(rules, "clue").groupBy("path", "suggested")
              .agg(F.sum(-F.log1p(-F.col("chance"))).alias("score")))
    listed = lists.select("path", F.explode("recipients").alias("suggested"))
    rank = F.row_number().over(Window.partitionBy("path").orderBy(F.desc("score"), "suggested"))
    top = scored.join(listed, ["path", "suggested"], "left_anti").withColumn("rank", rank).filter(F.col("rank") <= k)
    found = top.groupBy("path").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "suggested"))), lambda s: s["suggested"]).alias("suggested"))
    return lists.select("path").join(found, "path", "left").select("path", F.coalesce("suggested", F.array().cast("array<string>")).alias("suggested"))


def commonest_recipients(earlier: DataFrame, lists: DataFrame, k: int = 5) -> DataFrame:
    """(path, is_common): is ``hidden`` one of the ``k`` addresses outside the
    ``recipients`` that are on most ``earlier`` lists? The simple guess to compare with.

    Only the commonest addresses, ``k`` more than the longest list has, can matter.
    """
    counts = earlier.select(F.explode(F.array_distinct("recipients")).alias("address")).groupBy("address").agg(F.count("*").alias("n"))
    longest = lists.agg(F.max(F.size("recipients"))).first()[0] or 0
    order = [F.desc("n"), F.asc("address")]
    top = counts.orderBy(*order).limit(longest + k).select("address", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    hidden = lists.select("path", F.col("hidden").alias("address")).join(top, "address").select("path", F.col("rank").alias("hidden_rank"))
    others = lists.select("path", F.explode(F.array_distinct("recipients")).alias("address")).join(top, "address").select("path", "rank")
    before = (hidden.join(others, "path", "left").groupBy("path", "hidden_rank")
              .agg(F.count_if(F.col("rank") < F.col("hidden_rank")).alias("before"), F.count_if(F.col("rank") == F.col("hidden_rank")).alias("present")))
    common = before.select("path", ((F.col("hidden_rank") - F.col("before") <= k) & (F.col("present") == 0)).alias("is_common"))
    return lists.select("path").join(common, "path", "left").select("path", F.coalesce("is_common", F.lit(False)).alias("is_common"))


def forgotten_recipients(lists: DataFrame, cutoff: str, model_path: str) -> DataFrame:
    """For each of ``lists`` (path, sent_at, sender, recipients) sent from
    ``cutoff`` on, is its last recipient suggested from the others?

    The rules are learnt from the lists before, and saved under ``model_path``.
    """
    earlier = lists.filter(F.col("sent_at") < F.lit(cutoff).cast("timestamp"))
    learn_last_recipients(earlier).write.mode("overwrite").parquet(model_path)
    rules = lists.sparkSession.read.parquet(model_path)
    later = lists.filter(F.col("sent_at") >= F.lit(cutoff).cast("timestamp")).select(
        "path", "sender", F.element_at("recipients", -1).alias("hidden"), F.slice("recipients", 1, F.size("recipients") - 1).alias("recipients"))
    return (later.select("path", "hidden").join(suggest_recipients(later, rules), "path").join(commonest_recipients(earlier, later), "path")
            .select("path", "hidden", "suggested", F.array_contains("suggested", F.col("hidden")).alias("hit"), F.col("is_common").alias("baseline_hit")))


def recipient_lists(messages: DataFrame, at_least: int = 3) -> DataFrame:
    """(path, sent_at, sender, recipients) of dated messages with ``at_least``
    different recipients, as lower-cased bare addresses in the order written."""
    recipients = F.transform(A.distinct_by_address(all_entries(messages)), A.address_key)
    return (messages.filter("sender is not null and sent_at is not null")
            .select("path", "sent_at", A.address_key(F.col("sender")).alias("sender"), recipients.alias("recipients"))
            .filter(F.size("recipients") >= at_least))
