"""Ready-to-run analyses over an archive folder.

Each function takes a session and a folder holding the ``mail_files``,
``label_files`` and ``label_codes`` tables (topics: ``discussion_files``) and returns the result as a
DataFrame. Parsed tables are shared through ``Archive`` so a series of
analyses parses the archive once; whole jobs (``*_report``) start from the
raw listings and write their outputs under the session's checkpoint folder.
"""

from __future__ import annotations

import secrets

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from missive.operators import activity as ACT
from missive.operators import address_book as AB
from missive.operators import edges as E
from missive.operators import graph as G
from missive.operators import groups as GR
from missive.operators import header_table as HT
from missive.operators import knowledge as K
from missive.operators import labels as L
from missive.operators import learning as LRN
from missive.operators import lookalikes as LK
from missive.operators import prediction as P
from missive.operators import pseudonyms as PS
from missive.operators import quotes as QT
from missive.operators import search as SRC
from missive.operators import similarity as SIM
from missive.operators import sketches as SK
from missive.operators import timejoins as TJ
from missive.operators import responses as R
from missive.operators import traffic as T
from missive.operators import trends as TD
from missive.operators.ingest import message_files
from missive.plans import jobs as J
from missive.plans.archive import Archive
from missive.session import scratch_dir
from missive.sources import archive as S
from missive.streaming import jobs as SJ


def _a(spark: SparkSession, folder: str) -> Archive:
    return Archive.open(spark, folder)


# --- files and ingest -------------------------------------------------------

def current_files(spark, folder):
    a = _a(spark, folder)
    return S.current_files(a.mail_files(), a.label_files())


def message_keys(spark, folder):
    a = _a(spark, folder)
    return S.message_keys(a.mail_files(), a.label_files())


def ingest_messages(spark, folder):
    """Parse the archive into the messages table that all later jobs read."""
    return _a(spark, folder).messages()


def quarantine_bad_messages(spark, folder):
    return _a(spark, folder).quarantine()


def ingest_labels(spark, folder):
    """Parse label files, write the label table and the quarantined lines."""
    a = _a(spark, folder)
    out = scratch_dir(spark, "ingest_labels")
    J.write_table(L.quarantine_bad_label_lines(a.label_files(), a.label_codes()), f"{out}/quarantine")
    return J.write_table(L.ingest_labels(a.label_files(), a.label_codes()), f"{out}/message_labels")


def quarantine_bad_label_lines(spark, folder):
    a = _a(spark, folder)
    return L.quarantine_bad_label_lines(a.label_files(), a.label_codes())


def cross_folder_copies(spark, folder):
    return T.cross_folder_copies(_a(spark, folder).mail_files())


def body_length_stats(spark, folder):
    return ACT.body_length_stats(_a(spark, folder).mail_files())


def address_book(spark, folder):
    """Every person's address with the name they go by."""
    return AB.address_book(_a(spark, folder).messages())


def recover_quoted_messages(spark, folder):
    """Earlier messages that later ones quote."""
    return QT.recover_quoted_messages(_a(spark, folder).mail_files())


def message_headers(spark, folder):
    """Every header of every message, by name."""
    return HT.message_headers(_a(spark, folder).mail_files())


def headers_per_folder(spark, folder):
    return HT.headers_per_folder(message_headers(spark, folder))


def pseudonymised_archive(spark, folder, secret: str | None = None):
    """Write a copy of the archive with pseudonyms instead of addresses.

    Keep the ``secret`` to add mail to the copy later; without one, a new one is
    drawn and forgotten.
    """
    shared = PS.pseudonymised_archive(_a(spark, folder).mail_files(), secret or secrets.token_hex(32))
    return J.write_table(shared, f"{scratch_dir(spark, 'shareable')}/messages")


def lookalike_addresses(spark, folder):
    """Addresses that are one typing slip apart."""
    return LK.lookalike_addresses(address_book(spark, folder))


# --- direct and broadcast mail ---------------------------------------------

def direct_messages(spark, folder):
    return T.direct_messages(_a(spark, folder).messages())


def broadcast_messages(spark, folder):
    return T.broadcast_messages(_a(spark, folder).messages())


def direct_recipient_counts(spark, folder):
    return T.direct_recipient_counts(_a(spark, folder).messages())


def broadcast_sender_counts(spark, folder):
    return T.broadcast_sender_counts(_a(spark, folder).messages())


def top_direct_recipients(spark, folder, k: int = 3):
    return T.top_direct_recipients(_a(spark, folder).messages(), k)


def top_broadcast_senders(spark, folder, k: int = 1):
    return T.top_broadcast_senders(_a(spark, folder).messages(), k)


def direct_and_broadcast_senders(spark, folder):
    return T.direct_and_broadcast_senders(_a(spark, folder).messages())


def recipient_fanout_distribution(spark, folder):
    return T.recipient_fanout_distribution(_a(spark, folder).messages())


def folder_message_counts(spark, folder):
    return T.folder_message_counts(_a(spark, folder).messages())


def header_completeness(spark, folder):
    return T.header_completeness(_a(spark, folder).messages())


def top_direct_recipients_per_folder(spark, folder, k: int = 3):
    return T.top_direct_recipients_per_folder(_a(spark, folder).messages(), k)


def recipient_role_mix(spark, folder):
    return T.recipient_role_mix(_a(spark, folder).messages())


# --- time and activity ------------------------------------------------------

def daily_message_volume(spark, folder):
    return ACT.daily_message_volume(_a(spark, folder).messages())


def weekday_hour_volume(spark, folder):
    return ACT.weekday_hour_volume(_a(spark, folder).messages())


def cumulative_sender_volume(spark, folder):
    return ACT.cumulative_sender_volume(_a(spark, folder).messages())


def sender_volume_spikes(spark, folder):
    return ACT.sender_volume_spikes(_a(spark, folder).messages())


def sender_activity_span(spark, folder):
    return ACT.sender_activity_span(_a(spark, folder).messages())


def monthly_top_senders(spark, folder, k: int = 10):
    return ACT.monthly_top_senders(_a(spark, folder).messages(), k)


def sender_sessions(spark, folder):
    return ACT.sender_sessions(_a(spark, folder).messages())


def subject_threads(spark, folder):
    return ACT.subject_threads(_a(spark, folder).messages())


def folder_audit_sample(spark, folder, fraction: float = 0.01, seed: int = 17):
    return ACT.folder_audit_sample(_a(spark, folder).messages(), fraction, seed)


def approx_distinct_senders_per_day(spark, folder):
    return ACT.approx_distinct_senders_per_day(_a(spark, folder).messages())


def approx_sender_volume_quantiles(spark, folder):
    return ACT.approx_sender_volume_quantiles(_a(spark, folder).messages())


def sender_volume_histogram(spark, folder, buckets: int = 20):
    return ACT.sender_volume_histogram(_a(spark, folder).messages(), buckets)


def rolling_active_senders(spark, folder, days: int = 30):
    """Write a summary of each day's senders and estimate, from these alone, how
    many people sent mail in the ``days`` days up to each day."""
    daily = J.write_table(SK.daily_sender_sketches(_a(spark, folder).messages()), f"{scratch_dir(spark, 'sender_sketches')}/daily")
    return SK.rolling_active_senders(daily, days)


def overlapping_sessions(spark, folder):
    """When two correspondents were at their mail at the same time."""
    a = _a(spark, folder)
    return TJ.overlapping_sessions(ACT.sender_sessions(a.messages()), a.edges())


def rising_words(spark, folder, k: int = 10):
    """What people began to talk about each month."""
    return TD.rising_words(PS.with_bodies(_a(spark, folder).mail_files()), k)


def mailing_lists(spark, folder):
    return ACT.mailing_lists(_a(spark, folder).messages())


# --- the mail graph ---------------------------------------------------------

def message_edges(spark, folder):
    return _a(spark, folder).edges()


def participant_edges(spark, folder):
    return E.participant_edges(_a(spark, folder).edges())


def pair_message_counts(spark, folder):
    return E.pair_message_counts(_a(spark, folder).edges())


def self_mail_counts(spark, folder):
    return E.self_mail_counts(_a(spark, folder).edges())


def distinct_correspondents(spark, folder):
    return E.distinct_correspondents(_a(spark, folder).edges())


def domain_volume(spark, folder):
    return E.domain_volume(_a(spark, folder).edges())


def mutual_correspondents(spark, folder):
    return E.mutual_correspondents(_a(spark, folder).edges())


def pair_interaction_strength(spark, folder):
    return E.pair_interaction_strength(_a(spark, folder).edges())


def approx_distinct_correspondents(spark, folder):
    return ACT.approx_distinct_correspondents(_a(spark, folder).edges())


def approx_top_recipients(spark, folder, k: int = 20):
    return ACT.approx_top_recipients(_a(spark, folder).edges(), k)


def correspondence_components(spark, folder):
    return G.correspondence_components(_a(spark, folder).edges())


def address_pagerank(spark, folder):
    return G.address_pagerank(_a(spark, folder).edges())


def hop_distance_from_address(spark, folder, source: str | None = None):
    a = _a(spark, folder)
    if source is None:
        source = G.busiest_sender_address(a.messages())
    if source is None:
        return spark.createDataFrame([], "address string, hops int")
    return G.hop_distance_from_address(a.edges(), source)


def who_could_know(spark, folder, source: str | None = None, start=K.START):
    """Who could have learned by mail what ``source``, the busiest sender if not
    given, knew at ``start``."""
    a = _a(spark, folder)
    source = source or G.busiest_sender_address(a.messages())
    if source is None:
        return spark.createDataFrame([], "address string, known_since timestamp, message_path string")
    return K.who_could_know(a.edges(), source, start)


def triangle_counts(spark, folder):
    return G.triangle_counts(_a(spark, folder).edges())


def broker_addresses(spark, folder):
    return G.broker_addresses(G.triangle_counts(_a(spark, folder).edges()))


def community_labels(spark, folder):
    return G.community_labels(_a(spark, folder).edges())


def mutual_reach_groups(spark, folder):
    return GR.mutual_reach_groups(_a(spark, folder).edges())


def core_numbers(spark, folder):
    return GR.core_numbers(_a(spark, folder).edges())


# --- replies ----------------------------------------------------------------

def reply_pairs(spark, folder):
    return _a(spark, folder).pairs()


def fastest_responses(spark, folder, k: int = 5):
    return R.fastest_responses(_a(spark, folder).pairs(), k)


def fastest_response_per_pair(spark, folder):
    return R.fastest_response_per_pair(_a(spark, folder).pairs())


def response_time_stats_per_responder(spark, folder):
    return R.response_time_stats_per_responder(_a(spark, folder).pairs())


def approx_median_response_per_pair(spark, folder):
    return R.approx_median_response_per_pair(_a(spark, folder).pairs())


def approx_response_time_quantiles(spark, folder):
    return R.approx_response_time_quantiles(_a(spark, folder).pairs())


def response_time_histogram(spark, folder):
    return R.response_time_histogram(_a(spark, folder).pairs())


def _response_features(spark, folder):
    a = _a(spark, folder)
    found = P.response_features(a.messages(), ACT.body_word_counts(a.mail_files()), a.edges(), a.pairs())
    return J.write_table(found, f"{scratch_dir(spark, 'response_features')}/features")


def response_classifier_features(spark, folder):
    """Write and return the table from which the response classifier learns."""
    return _response_features(spark, folder).select(*P.FEATURE_COLUMNS)


def response_classifier(spark, folder, cutoff=P.CUTOFF):
    """Each newer message's chance of an answer, learnt from the mail before it."""
    return P.response_classifier(_response_features(spark, folder), f"{scratch_dir(spark, 'response_classifier')}/model", cutoff)


def answers_per_label(spark, folder):
    """Which kinds of labeled mail get answered, and how fast."""
    a = _a(spark, folder)
    return R.answers_per_label(a.edges(), a.pairs(), a.labels(), a.label_codes())


def sender_tone_timeline(spark, folder):
    """The main tone of each sender's labeled mail, month by month."""
    a = _a(spark, folder)
    return L.sender_tone_timeline(a.messages(), a.labels())


def recipient_last_tone(spark, folder):
    """Each edge with the tone in which its recipient had last written."""
    a = _a(spark, folder)
    return TJ.recipient_last_tone(a.edges(), a.messages(), a.labels())


def reply_rate_per_sender(spark, folder):
    a = _a(spark, folder)
    return R.reply_rate_per_sender(a.edges(), a.pairs())


def unanswered_direct_mail(spark, folder):
    a = _a(spark, folder)
    return R.unanswered_direct_mail(T.direct_messages(a.messages()), a.pairs())


def reply_threads(spark, folder):
    return G.reply_threads(_a(spark, folder).pairs())


def response_chains(spark, folder):
    a = _a(spark, folder)
    pairs = a.pairs()
    return G.response_chains(pairs, G.reply_threads(pairs))


# --- labels -----------------------------------------------------------------

def labeled_messages(spark, folder):
    a = _a(spark, folder)
    return L.labeled_messages(a.messages(), a.label_files())


def unlabeled_messages(spark, folder):
    a = _a(spark, folder)
    return L.unlabeled_messages(a.messages(), a.label_files())


def labeled_counts_per_sender(spark, folder):
    a = _a(spark, folder)
    return L.labeled_counts_per_sender(L.labeled_messages(a.messages(), a.label_files()))


def label_coverage(spark, folder):
    a = _a(spark, folder)
    return L.label_coverage(a.messages(), a.label_files())


def orphan_label_files(spark, folder):
    a = _a(spark, folder)
    return L.orphan_label_files(a.messages(), a.label_files())


def label_distribution(spark, folder):
    a = _a(spark, folder)
    return L.label_distribution(a.labels(), a.label_codes())


def label_rollup(spark, folder):
    return L.label_rollup(_a(spark, folder).labels())


def label_cooccurrence(spark, folder):
    return L.label_cooccurrence(_a(spark, folder).labels())


def sender_label_profile(spark, folder):
    a = _a(spark, folder)
    return L.sender_label_profile(L.labeled_messages(a.messages(), a.label_files()), a.labels())


def subject_terms_per_label(spark, folder, k: int = 10):
    a = _a(spark, folder)
    labeled = L.labeled_messages(a.messages(), a.label_files()).select("message_key")
    with_subject = labeled.join(a.messages().select("message_key", "subject"), "message_key")
    return L.subject_terms_per_label(with_subject, a.labels(), k)


# --- whole jobs -------------------------------------------------------------

def direct_broadcast_report(spark, folder):
    return J.direct_broadcast_report(_a(spark, folder).mail_files(), scratch_dir(spark, "direct_broadcast"))


def fastest_responses_report(spark, folder):
    return J.fastest_responses_report(_a(spark, folder).mail_files(), scratch_dir(spark, "fastest_responses"))


def labeled_volume_report(spark, folder):
    a = _a(spark, folder)
    histogram, _ = J.labeled_volume_report(a.mail_files(), a.label_files(), scratch_dir(spark, "labeled_volume"))
    return histogram


def write_ranking_report(spark, folder):
    return J.write_ranking_report(_a(spark, folder).mail_files(), scratch_dir(spark, "ranking_report"))


def monthly_message_archive(spark, folder):
    return J.monthly_message_archive(_a(spark, folder).messages(), _a(spark, folder).work())


def write_reply_report(spark, folder):
    return J.write_reply_report(_a(spark, folder).pairs(), f"{_a(spark, folder).work()}/report")


def reply_pairs_by_subject_group(spark, folder):
    """Reply pairs for each original and reply subject: which subjects make
    reply matching grow."""
    return _a(spark, folder).pairs().groupBy("subject", "response_subject").agg(F.count(F.lit(1)).alias("n_pairs"))



# --- incremental jobs -------------------------------------------------------
# The listing tables are read as streams of files; progress and state are
# kept under the session's checkpoint folder, one new folder per run.

def _stream_dirs(spark, name):
    root = scratch_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def _mail_source(folder):
    return S.table_path(folder, "mail_files")


def _label_source(folder):
    return S.table_path(folder, "label_files")


def incremental_ingest_messages(spark, folder):
    out, cp = _stream_dirs(spark, "incremental_ingest")
    return SJ.incremental_ingest_messages(spark, _mail_source(folder), out, cp)


def streaming_direct_recipient_counts(spark, folder):
    out, cp = _stream_dirs(spark, "streaming_direct_counts")
    return SJ.streaming_direct_recipient_counts(spark, _mail_source(folder), out, cp)


def streaming_top_broadcast_sender(spark, folder, k: int = 1):
    out, cp = _stream_dirs(spark, "streaming_top_broadcast")
    return SJ.streaming_top_broadcast_sender(spark, _mail_source(folder), out, cp, k)


def streaming_hourly_volume(spark, folder):
    out, cp = _stream_dirs(spark, "streaming_hourly")
    return SJ.streaming_hourly_volume(spark, _mail_source(folder), out, cp)


def streaming_watermarked_daily_volume(spark, folder):
    out, cp = _stream_dirs(spark, "streaming_daily")
    return SJ.streaming_watermarked_daily_volume(spark, _mail_source(folder), out, cp)


def streaming_late_file_report(spark, folder):
    out, cp = _stream_dirs(spark, "streaming_late_files")
    return SJ.streaming_late_file_report(spark, _mail_source(folder), out, cp)


def streaming_new_correspondents(spark, folder):
    out, cp = _stream_dirs(spark, "streaming_new_correspondents")
    return SJ.streaming_new_correspondents(spark, _mail_source(folder), out, cp)


def streaming_sender_sessions(spark, folder):
    out, cp = _stream_dirs(spark, "streaming_sessions")
    return SJ.streaming_sender_sessions(spark, _mail_source(folder), out, cp)


def streaming_fastest_responses(spark, folder, k: int = 5):
    out, cp = _stream_dirs(spark, "streaming_fastest")
    return SJ.streaming_fastest_responses(spark, _mail_source(folder), out, cp, k)


def streaming_label_ingest(spark, folder):
    out, cp = _stream_dirs(spark, "streaming_labels")
    labels, _ = SJ.streaming_label_ingest(spark, _label_source(folder), _a(spark, folder).label_codes(), out, cp)
    return labels


def streaming_labeled_volume(spark, folder):
    out, cp = _stream_dirs(spark, "streaming_labeled_volume")
    return SJ.streaming_labeled_volume(spark, _mail_source(folder), _label_source(folder), out, cp)


def upsert_label_versions(spark, folder, n_batches: int = 4):
    """Merge the label listing in arrival batches (by modification time) into the label table."""
    a = _a(spark, folder)
    listing = a.label_files()
    bounds = listing.agg(F.min("modified_at").alias("lo"), F.max("modified_at").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "message_key string, path string, line_no int, category int, "
                                         "subcategory int, frequency int")
    step = (bounds["hi"] - bounds["lo"]) / n_batches
    edges = [bounds["lo"] + step * i for i in range(1, n_batches)]
    batches = []
    lower = None
    for upper in edges + [None]:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (F.col("modified_at") >= F.lit(lower))
        if upper is not None:
            cond = cond & (F.col("modified_at") < F.lit(upper))
        batches.append(listing.filter(cond))
        lower = upper
    return SJ.upsert_label_versions(spark, batches, scratch_dir(spark, "label_versions"), a.label_codes())


# --- text models ------------------------------------------------------------

def _current_message_listing(spark, folder):
    return S.latest_listing(message_files(_a(spark, folder).mail_files()))


def label_classifier(spark, folder):
    """Train the topic classifier, save it, and label every message."""
    a = _a(spark, folder)
    work = scratch_dir(spark, "label_classifier")
    result, report = LRN.label_classifier(a.messages(), _current_message_listing(spark, folder), a.labels(),
                                          model_path=f"{work}/model")
    spark.createDataFrame([report]).write.mode("overwrite").json(f"{work}/evaluation")
    return result


def label_classifier_evaluation(spark, folder):
    return LRN.label_classifier_evaluation(label_classifier(spark, folder))


def _discussion_topics(spark, folder, k):
    """The topics of the discussion posts, learnt once and saved, and their texts."""
    work = scratch_dir(spark, "topic_model")
    texts = J.write_table(LRN.message_terms(S.read_table(spark, folder, "discussion_files")), f"{work}/terms")
    model = LRN.topic_model(texts, k)
    model.write().save(f"{work}/model")
    return model, texts


def topic_model(spark, folder, k: int = 10):
    """Find the topics of discussion posts and each post's mixture of them."""
    return LRN.topic_mixtures(*_discussion_topics(spark, folder, k))


def topic_terms(spark, folder, k: int = 10, n_terms: int = 10):
    """The likeliest words of each topic that ``topic_model`` finds."""
    return LRN.topic_terms(_discussion_topics(spark, folder, k)[0], n_terms)


def message_search(spark, folder, k: int = 10):
    """For each label, the messages that best match its description."""
    a = _a(spark, folder)
    queries = SRC.query_words(a.label_codes().select("category", "subcategory", "description"), "description")
    words = [r.word for r in queries.select("word").distinct().collect()]  # those of a legend of some fifty entries
    index = J.write_table(SRC.index_messages(a.mail_files(), words), f"{scratch_dir(spark, 'search')}/index")
    return SRC.best_matches(index, queries, k)


def near_duplicate_messages(spark, folder, threshold: float = 0.8):
    return SIM.near_duplicate_messages(_current_message_listing(spark, folder), threshold)
