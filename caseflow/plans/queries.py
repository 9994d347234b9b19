"""Named queries over a folder of input tables.

Every function takes a SparkSession and the folder holding the tables
(case_submissions, landing_files, arrival_events, landing_blobs) and returns a
DataFrame. Jobs that write (stages, catalog, streams) write below a fresh folder in the
shared ``spark.checkpoint.dir`` and return what they wrote, read back.

The chain the case queries share:

* landing rows: the latest version of every '.csv' landing file;
* raw rows R: landing rows after null tokens, lineage (one run instant) and clean tags;
* upserted raw rows: the same, stamped with each file version's landing instant;
* trusted rows T: upserted raw rows with cleaned subject, agency and type;
* the star over T, and D: its fact with type and agency names restored.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions import instant_text
from caseflow.functions.time import format_run_instant
from caseflow.operators import approx, dashboard, history, landing_audit, learn, notifications, precedents, profile, replies, shifts, star, summaries
from caseflow.operators.layers import raw_at_landing, raw_at_run, to_raw, to_trusted
from caseflow.operators.star import Star, build_star, denormalize, star_integrity, star_row_counts
from caseflow.plans import checked_star, conformed, daily_star, release, stages, upsert
from caseflow.session import new_work_dir, use_utc
from caseflow.sources import catalog, csv_bytes, tables
from caseflow.sources import landing as landing_source
from caseflow.sources.layers import read_json_document, read_layer, read_star, write_json_document, write_layer, write_star
from caseflow.streaming import announced, bursts
from caseflow.streaming import ingest as stream_ingest
from caseflow.streaming import notifications as notification_stream

# Fixed run instants used when a query is run without its own, so repeated runs give
# identical tables: the end of the load period.
DEFAULT_RUN_TS = "2026-07-01T00:00:00+00:00"
DEFAULT_TRANSFORM_TS = "2026-07-01T00:10:00+00:00"

# Type chosen by default in the per-type dashboard queries.
DEFAULT_TOP_AGENCIES_TYPE = "Reclamação"
DEFAULT_FILTER_TYPE = "Denúncia"


# ---------------------------------------------------------------- shared chain


def landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the current version of every '.csv' landing file."""
    use_utc(spark)
    return landing_source.current_landing_rows(tables.case_submissions(spark, folder))


def raw_rows(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Raw-layer rows as the batch raw stage builds them."""
    return raw_at_run(landing_rows(spark, folder), run_ts)


def upserted_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-layer rows of the current file versions, stamped with their landing instant."""
    return raw_at_landing(landing_rows(spark, folder))


def trusted_rows(spark: SparkSession, folder: str, transform_ts: str = DEFAULT_TRANSFORM_TS) -> DataFrame:
    """Trusted rows T: upserted raw rows with cleaned text, in trusted-layer columns."""
    return to_trusted(upserted_raw_rows(spark, folder).drop("landing_file"), transform_ts)


def star_of(spark: SparkSession, folder: str, null_safe: bool = False) -> Star:
    """The star schema over T, as lazy DataFrames with measured dimensions."""
    return build_star(trusted_rows(spark, folder), null_safe=null_safe)


def denormalized_of(star: Star) -> DataFrame:
    """D of a built star."""
    return denormalize(star.fato_manifestacoes, star.dim_tipo, star.dim_orgao)


def denormalized_rows(spark: SparkSession, folder: str) -> DataFrame:
    """D: fact rows with type and agency names restored from their dimensions."""
    return denormalized_of(star_of(spark, folder))


def case_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cases with the names, tags and load calendar that the dashboard figures use."""
    return dashboard.case_rows(trusted_rows(spark, folder))


# ---------------------------------------------------------------- star


def dim_type(spark: SparkSession, folder: str) -> DataFrame:
    """Type dimension over T: distinct cleaned types, null included, keys in binary order."""
    return star.dim_type(trusted_rows(spark, folder))


def dim_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Agency dimension over T: distinct cleaned agency names, case-sensitive, null included."""
    return star.dim_agency(trusted_rows(spark, folder))


def dim_safety(spark: SparkSession, folder: str) -> DataFrame:
    """Safety dimension over T: observed (prompt tag, response tag) pairs."""
    return star.dim_safety(trusted_rows(spark, folder))


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension over T: one row per load instant with UTC calendar parts."""
    return star.dim_time(trusted_rows(spark, folder))


def star_denormalize(spark: SparkSession, folder: str) -> DataFrame:
    """D: fact rows with type and agency names restored."""
    return denormalized_rows(spark, folder)


def fact_null_safe_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with null type and agency names pointing at the null members."""
    return star_of(spark, folder, null_safe=True).fato_manifestacoes


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension: members, key range, unreferenced members, fact rows without a key."""
    return star_integrity(star_of(spark, folder))


# ---------------------------------------------------------------- dashboard


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Total cases and distinct non-null types and agencies."""
    return dashboard.headline_kpis(case_rows(spark, folder))


def total_cases_label(spark: SparkSession, folder: str) -> DataFrame:
    """The total as a label with dots between thousands."""
    return dashboard.total_cases_label(case_rows(spark, folder))


def count_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per non-null type, ranked."""
    return dashboard.count_by_type(case_rows(spark, folder))


def share_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each type's percentage of the cases with a known type."""
    return dashboard.share_by_type(case_rows(spark, folder))


def top_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten agencies with the most cases."""
    return dashboard.top_agencies(case_rows(spark, folder))


def top_agencies_for_type(
    spark: SparkSession, folder: str, tipo: str | None = DEFAULT_TOP_AGENCIES_TYPE
) -> DataFrame:
    """The ten agencies with the most cases of one type (all types for None)."""
    return dashboard.top_agencies_for_type(case_rows(spark, folder), tipo)


def top_agencies_every_type(spark: SparkSession, folder: str) -> DataFrame:
    """The ten agencies with the most cases within every type."""
    return dashboard.top_agencies_every_type(case_rows(spark, folder))


def type_options(spark: SparkSession, folder: str) -> DataFrame:
    """Selector options: 'Todos', then the types ascending."""
    return dashboard.type_options(case_rows(spark, folder))


def filter_by_type(spark: SparkSession, folder: str, tipo: str | None = DEFAULT_FILTER_TYPE) -> DataFrame:
    """Case rows of one type (all rows for None)."""
    return dashboard.filter_by_type(denormalized_rows(spark, folder), tipo)


def detail_listing(spark: SparkSession, folder: str, tipo: str | None = None) -> DataFrame:
    """Type, agency, subject and quantity of every case of the chosen type."""
    return dashboard.detail_listing(case_rows(spark, folder), tipo)


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard figure in one long table."""
    return dashboard.dashboard_snapshot(case_rows(spark, folder))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star, then a table of all subtotals made from its stored tables; returns that table."""
    root = new_work_dir(spark, "dashboard_cube")
    write_star(star_of(spark, folder).tables(), posixpath.join(root, "star"))
    cases = dashboard.star_case_rows(read_star(spark, posixpath.join(root, "star")))
    write_layer(dashboard.dashboard_cube(cases), posixpath.join(root, "cube"))
    return read_layer(spark, posixpath.join(root, "cube"))


def type_by_agency_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per (agency, type) with the share of the agency's typed cases."""
    return dashboard.type_by_agency_matrix(case_rows(spark, folder))


def cases_by_load_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cases, agencies and types per load month."""
    return dashboard.cases_by_load_month(case_rows(spark, folder))


def cases_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per load weekday and type."""
    return dashboard.cases_by_weekday(case_rows(spark, folder))


def monthly_top_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """The five agencies with the most cases in each load month."""
    return dashboard.monthly_top_agencies(case_rows(spark, folder))


def flagged_share_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency, cases with any safety tag and their share."""
    return dashboard.flagged_share_by_agency(case_rows(spark, folder))


def safety_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cases and percentage per observed tag pair."""
    return dashboard.safety_pair_counts(case_rows(spark, folder))


def top_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent subjects."""
    return dashboard.top_subjects(case_rows(spark, folder))


def top_subjects_per_agency(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent subjects of each agency."""
    return dashboard.top_subjects_per_agency(case_rows(spark, folder))


def top10_agency_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Agency count and the shares of the largest and ten largest agencies."""
    return dashboard.agency_concentration(case_rows(spark, folder))


def top_terms_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent letter words per type."""
    return dashboard.top_terms_by_type(trusted_rows(spark, folder))


def type_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per load month and type with the change from the month before."""
    return dashboard.type_trend_by_month(case_rows(spark, folder))


def reply_length_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Length of replies against the letters they answer, per type."""
    return dashboard.reply_length_by_type(trusted_rows(spark, folder))


# ---------------------------------------------------------------- profiles


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and ordered column names of the raw layer."""
    return profile.table_shape(raw_rows(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per raw-layer column, zeros included."""
    return profile.null_counts(raw_rows(spark, folder))


def distribution_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of raw type and clean prompt tag, null group kept."""
    raw = raw_rows(spark, folder)
    return profile.distributions_with_nulls(raw, ["tipo_manifestacao", "prompt_safety_issues_clean"])


def null_token_census(spark: SparkSession, folder: str) -> DataFrame:
    """Null tokens and empty fields per landing column before they become null."""
    return profile.null_token_census(landing_rows(spark, folder))


def type_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw spelling of type with its cleaned value."""
    return profile.type_variants(raw_rows(spark, folder))


def safety_tag_census(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw spelling of the tag lists with its clean tag."""
    return profile.safety_tag_census(raw_rows(spark, folder))


def text_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Letter and reply lengths per cleaned type."""
    return profile.text_length_profile(trusted_rows(spark, folder))


def agency_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Agency names that differ only in case or accents, grouped."""
    return profile.agency_name_variants(trusted_rows(spark, folder))


# ---------------------------------------------------------------- batch jobs


def raw_stage(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Raw layer and its quality report written to a fresh folder; returns the layer."""
    return stages.raw_stage(spark, landing_rows(spark, folder), new_work_dir(spark, "raw_stage"), run_ts)


def trusted_stage(
    spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS, transform_ts: str = DEFAULT_TRANSFORM_TS
) -> DataFrame:
    """Raw then trusted layer written to a fresh folder; returns the trusted layer."""
    out = new_work_dir(spark, "trusted_stage")
    raw = stages.raw_stage(spark, landing_rows(spark, folder), out, run_ts)
    return stages.trusted_stage(spark, raw, out, transform_ts)


def refined_stage(
    spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS, transform_ts: str = DEFAULT_TRANSFORM_TS
) -> DataFrame:
    """Raw, trusted and star layers written to a fresh folder; returns the fact."""
    out = new_work_dir(spark, "refined_stage")
    raw = stages.raw_stage(spark, landing_rows(spark, folder), out, run_ts)
    trusted = stages.trusted_stage(spark, raw, out, transform_ts)
    return stages.refined_stage(spark, trusted, out)


def end_to_end_refresh(
    spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS, transform_ts: str = DEFAULT_TRANSFORM_TS
) -> DataFrame:
    """The three stages in order in one job; returns the star row counts."""
    out = new_work_dir(spark, "refresh")
    return stages.end_to_end_refresh(spark, landing_rows(spark, folder), out, run_ts, transform_ts)


def raw_upsert_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every landed '.csv' file version into a raw table by source file."""
    use_utc(spark)
    table_dir = posixpath.join(new_work_dir(spark, "raw_upsert"), "raw")
    upsert.merge_file_versions(spark, tables.case_submissions(spark, folder), table_dir)
    return upsert.read_upserted(spark, table_dir)


def incremental_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed files into a stored star, first up to the last day but one, then the last
    day as a daily run does; returns the stored cases. Keys once given never change."""
    use_utc(spark)
    rows = tables.case_submissions(spark, folder)
    root = new_work_dir(spark, "daily_star")
    last_day = rows.agg(F.max(F.to_date("landed_at"))).first()[0]
    if last_day is not None:
        daily_star.load_landed_files(spark, rows, root, last_day - dt.timedelta(days=1))
    daily_star.load_landed_files(spark, rows, root)
    return daily_star.stored_cases(spark, root)


def audited_star_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Check each day's files and publish the star of the good days; returns the verdict on every day."""
    return checked_star.publish_checked_days(spark, tables.case_submissions(spark, folder), new_work_dir(spark, "checked_star"))


def public_case_release(spark: SparkSession, folder: str) -> DataFrame:
    """Write the public case counts, without combinations so rare that they single out a citizen."""
    return release.release_case_counts(spark, trusted_rows(spark, folder), new_work_dir(spark, "public_release"))


def conformed_star(spark: SparkSession, folder: str) -> DataFrame:
    """Star with one member for each real type and agency, written with its name mappings;
    returns the stored cases with their merged names."""
    return conformed.conformed_star(spark, trusted_rows(spark, folder), new_work_dir(spark, "conformed_star"))


def written_star_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the star over T, as written."""
    root = new_work_dir(spark, "star")
    write_star(star_of(spark, folder).tables(), root)
    return star_row_counts(read_star(spark, root))


def catalog_sql(spark: SparkSession, folder: str, database: str = "caseflow", tipo: str | None = None) -> DataFrame:
    """Write the star over T, register it in ``database`` and count cases per type
    name through SQL."""
    root = new_work_dir(spark, "catalog")
    paths = write_star(star_of(spark, folder).tables(), posixpath.join(root, "tables"))
    catalog.register_star(spark, database, paths, posixpath.join(root, "database"))
    return catalog.cases_per_type(spark, database, tipo)


def raw_quality_report(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Run the raw stage (which writes the JSON report) and return the report's long form."""
    raw = raw_stage(spark, folder, run_ts)
    return profile.raw_quality_report(raw, format_run_instant(run_ts))


def trusted_quality_report(
    spark: SparkSession, folder: str, transform_ts: str = DEFAULT_TRANSFORM_TS
) -> DataFrame:
    """Profile T, write it as one JSON document and return its long form."""
    report = profile.trusted_quality_report(trusted_rows(spark, folder, transform_ts), format_run_instant(transform_ts))
    out = posixpath.join(new_work_dir(spark, "trusted_report"), "trusted_quality_report")
    write_json_document(profile.report_document(report, profile.TRUSTED_REPORT_SECTIONS), out)
    return report


# ---------------------------------------------------------------- landing CSV bytes


def landing_csv_read(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows parsed from the raw bytes of landing files; malformed files left out."""
    use_utc(spark)
    return csv_bytes.landing_rows_from_records(csv_bytes.csv_records(tables.landing_blobs(spark, folder)))


def landing_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Header and record-width check of each landing file held as bytes."""
    use_utc(spark)
    return csv_bytes.schema_check(csv_bytes.csv_files(tables.landing_blobs(spark, folder)))


# ---------------------------------------------------------------- landing audits


def file_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions, first and last landing, latest size and tag per stored object."""
    return landing_audit.file_version_history(tables.landing_files(spark, folder))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Object versions landing after the date in their folder path."""
    use_utc(spark)
    return landing_audit.late_files(tables.landing_files(spark, folder))


def landing_suffix_census(spark: SparkSession, folder: str) -> DataFrame:
    """Object versions and bytes per file suffix, and whether it starts an ingest."""
    return landing_audit.landing_suffix_census(tables.landing_files(spark, folder))


def file_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept, added and removed between consecutive versions of rewritten files."""
    return landing_audit.file_version_diff(tables.case_submissions(spark, folder))


def month_end_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Case counts per type at each month end, and how rewritten files changed them since."""
    use_utc(spark)
    rows = landing_source.csv_rows(tables.case_submissions(spark, folder))
    raw = to_raw(rows, instant_text("landed_at"), keep=("landing_file", "landed_at"))
    return landing_audit.month_end_revisions(to_trusted(raw, DEFAULT_TRANSFORM_TS))


def duplicate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical current landing rows with copy and file counts."""
    return landing_audit.duplicate_submissions(upserted_raw_rows(spark, folder))


def late_file_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Cases of files that landed after their folder date, per agency and month."""
    raw = upserted_raw_rows(spark, folder)
    return landing_audit.late_file_impact(to_trusted(raw, DEFAULT_TRANSFORM_TS))


def daily_ingest_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Files, cases and late files per UTC landing day."""
    return landing_audit.daily_ingest_volume(upserted_raw_rows(spark, folder))


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed '.csv' version against rows loaded, bytes held and notifications."""
    use_utc(spark)
    return landing_audit.ingest_reconciliation(
        tables.landing_files(spark, folder),
        tables.case_submissions(spark, folder),
        tables.landing_blobs(spark, folder),
        notifications.created_keys(tables.arrival_events(spark, folder)),
    )


def case_row_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write when each landed case row was valid over the rewrites of its file; returns that table."""
    use_utc(spark)
    path = posixpath.join(new_work_dir(spark, "case_history"), "history")
    write_layer(history.case_row_history(tables.case_submissions(spark, folder)), path)
    return read_layer(spark, path)


# ---------------------------------------------------------------- replies


def reply_template_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of agency replies that differ only in names and numbers."""
    return replies.reply_template_groups(tables.read_table(spark, folder, "agency_replies"))


def reply_precedents(spark: SparkSession, folder: str) -> DataFrame:
    """For each unanswered letter, the agency's replies to the three most similar letters on the subject."""
    return precedents.reply_precedents(trusted_rows(spark, folder))


def agency_backlog_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cases without a reply per agency and load month, with the running total."""
    return replies.agency_backlog_by_month(trusted_rows(spark, folder))


def volume_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Days from which an agency lastingly receives or answers more or fewer cases."""
    return shifts.volume_shifts(trusted_rows(spark, folder), tables.read_table(spark, folder, "agency_replies"))


# ---------------------------------------------------------------- notifications


def arrival_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """Created '.csv' object versions that start an ingest, once each."""
    return notifications.arrival_trigger(tables.arrival_events(spark, folder))


def event_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per notification: record count, event time span and delivery lag."""
    return notifications.event_delivery_lag(tables.arrival_events(spark, folder))


def duplicate_event_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Notifications delivered more than once."""
    return notifications.duplicate_event_deliveries(tables.arrival_events(spark, folder))


def missing_arrival_events(spark: SparkSession, folder: str) -> DataFrame:
    """Objects with fewer creation notifications than landed versions."""
    return notifications.missing_arrival_events(
        tables.landing_files(spark, folder), tables.arrival_events(spark, folder)
    )


def stream_arrival_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the notification table through the de-duplicating flattener and return
    what the stream committed."""
    use_utc(spark)
    root = new_work_dir(spark, "arrival_stream")
    out, checkpoint = posixpath.join(root, "records"), posixpath.join(root, "_checkpoint")
    source = notification_stream.notification_stream(spark, posixpath.join(folder, "arrival_events.parquet"))
    query = notification_stream.start_record_sink(notification_stream.deduplicated_records(source), out, checkpoint)
    stream_ingest.run_to_end(query)
    return spark.read.parquet(out).select(*notifications.EVENT_COLUMNS)


def event_driven_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the notifications; each loads the file it names as it stood at delivery. Returns the raw table."""
    use_utc(spark)
    root = new_work_dir(spark, "announced_ingest")
    table, reports, checkpoint = (posixpath.join(root, name) for name in ("raw", "raw_quality_reports", "_checkpoint"))
    source = notification_stream.notification_stream(spark, posixpath.join(folder, "arrival_events.parquet"))
    stream_ingest.run_to_end(announced.start_announced_ingest(source, tables.case_submissions(spark, folder), table, reports, checkpoint))
    return upsert.read_upserted(spark, table)


def arrival_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the notifications and report each burst of new files when it is over, the last one after a quiet hour."""
    use_utc(spark)
    root = new_work_dir(spark, "arrival_bursts")
    ticks, out, checkpoint = (posixpath.join(root, name) for name in ("ticks", "bursts", "_checkpoint"))
    source = posixpath.join(folder, "arrival_events.parquet")
    latest = tables.arrival_events(spark, folder).agg(F.max(F.unix_micros("delivered_at"))).first()[0] or 0
    for instant in (0, latest + 2 * 3_600_000_000):
        bursts.mark_time(spark, ticks, F.timestamp_micros(F.lit(instant)))
        stream_ingest.run_to_end(bursts.start_burst_reports(spark, source, ticks, out, checkpoint))
    return bursts.reported_bursts(spark, out)


# ---------------------------------------------------------------- approximate and models


def approx_distinct_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct agencies per type and overall."""
    return approx.approx_distinct_agencies(trusted_rows(spark, folder))


def distinct_agencies_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sketches of the agencies, then answer every range of months from them alone."""
    path = posixpath.join(new_work_dir(spark, "agency_sketches"), "daily")
    write_layer(summaries.daily_agency_sketches(trusted_rows(spark, folder)), path)
    daily = read_layer(spark, path)
    found = summaries.distinct_agencies(daily, summaries.month_periods(daily))
    return found.select(F.col("from_day").alias("from_month"), F.trunc("to_day", "month").alias("to_month"), "tipo_manifestacao", "agencies_estimate")


def approx_top_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """Agencies with at least one percent of the named cases."""
    return approx.approx_top_agencies(trusted_rows(spark, folder))


def approx_text_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile letter length per type."""
    return approx.approx_text_length_quantiles(trusted_rows(spark, folder))


def agency_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Agencies clustered by their mix of case types."""
    return learn.agency_profile_clusters(case_rows(spark, folder))


def case_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a type classifier on earlier loads, save it, score later loads per type."""
    model_path = posixpath.join(new_work_dir(spark, "case_type_model"), "model")
    return learn.case_type_classifier(trusted_rows(spark, folder), model_path)


def landing_csv_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files held as bytes that are rejected whole, with the reason."""
    use_utc(spark)
    return csv_bytes.rejected_files(csv_bytes.csv_files(tables.landing_blobs(spark, folder)))


def agency_reply_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How often each agency's cases carry a reply."""
    return dashboard.agency_reply_rate(trusted_rows(spark, folder))


def report_json_sink(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The raw quality report as the raw stage writes it: one JSON document, read back."""
    out = new_work_dir(spark, "report_json")
    raw = stages.raw_stage(spark, landing_rows(spark, folder), out, run_ts)
    schema = profile.report_document(
        profile.raw_quality_report(raw, format_run_instant(run_ts)), profile.RAW_REPORT_SECTIONS
    ).schema
    return read_json_document(spark, posixpath.join(out, stages.RAW_REPORT_DIR), schema)
