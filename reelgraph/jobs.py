"""One function per question, taking (spark, root).

``root`` is the folder holding the stored tables (``persons.parquet``,
``movies.parquet``, ``credits.parquet``, ``movie_metadata.parquet``,
``metadata_feed.parquet``).  Each function reads what it needs and returns
the lazy answer DataFrame; nothing is collected except the one scalar that
picks a default name parameter.

Per-name questions take an optional name.  Without one they answer for the
busiest name of the role (most credits, ties to the smallest name), which
for actors is the ``Uncredited`` placeholder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.matches import ACTOR, DIRECTOR
from .plans import (answers, catalogue, estimates, feed, leaderboards, linking, matches, model,
                    monthly, network, partnerships, profiles, quality, recommendations, refresh,
                    search)
from .settings import apply_recommended, work_dir
from .sources import snapshot_load
from .sources.feed_csv import read_csv_by_header
from .sources.snapshots import read_latest, read_version, versions, write_version
from .sources.tables import (FEED_SCHEMA, METADATA_SCHEMA, PERSONS_SCHEMA, Graph, conform,
                             read_feed, read_graph, read_metadata)


def _load(spark: SparkSession, root: str) -> tuple[Graph, DataFrame]:
    apply_recommended(spark)
    return read_graph(spark, root), read_metadata(spark, root)


def _name(g: Graph, role, name: str | None) -> str | None:
    return name if name is not None else answers.busiest_name(g, role)


# Per-name answers ---------------------------------------------------------

def actor_avg_vote(spark, root, actor_name=None):
    g, meta = _load(spark, root)
    return answers.actor_avg_vote(g, meta, _name(g, ACTOR, actor_name))


def actor_avg_revenue(spark, root, actor_name=None):
    g, meta = _load(spark, root)
    return answers.actor_avg_revenue(g, meta, _name(g, ACTOR, actor_name))


def director_avg_vote(spark, root, director_name=None):
    g, meta = _load(spark, root)
    return answers.director_avg_vote(g, meta, _name(g, DIRECTOR, director_name))


def director_avg_revenue(spark, root, director_name=None):
    g, meta = _load(spark, root)
    return answers.director_avg_revenue(g, meta, _name(g, DIRECTOR, director_name))


def director_avg_profit(spark, root, director_name=None):
    g, meta = _load(spark, root)
    return answers.director_avg_profit(g, meta, _name(g, DIRECTOR, director_name))


def director_avg_film_profit(spark, root, director_name=None):
    g, meta = _load(spark, root)
    return answers.director_avg_film_profit(g, meta,
                                            _name(g, DIRECTOR, director_name))


def actor_avg_revenue_json(spark, root, actor_name=None):
    g, meta = _load(spark, root)
    return answers.actor_avg_revenue_json(g, meta, _name(g, ACTOR, actor_name))


def director_avg_vote_json(spark, root, director_name=None):
    g, meta = _load(spark, root)
    return answers.director_avg_vote_json(g, meta, _name(g, DIRECTOR, director_name))


def director_avg_revenue_json(spark, root, director_name=None):
    g, meta = _load(spark, root)
    return answers.director_avg_revenue_json(g, meta, _name(g, DIRECTOR, director_name))


def director_avg_profit_json(spark, root, director_name=None):
    g, meta = _load(spark, root)
    return answers.director_avg_profit_json(g, meta, _name(g, DIRECTOR, director_name))


def actor_avg_vote_json(spark, root, actor_name=None):
    g, meta = _load(spark, root)
    return answers.actor_avg_vote_json(g, meta, _name(g, ACTOR, actor_name))


def actor_summary_by_name(spark, root):
    return answers.actor_summary_by_name(*_load(spark, root))


def director_summary_by_name(spark, root):
    return answers.director_summary_by_name(*_load(spark, root))


# Leaderboards -------------------------------------------------------------

def top_actors_by_popularity(spark, root):
    return leaderboards.top_actors_by_popularity(*_load(spark, root))


def top_actors_json(spark, root):
    return leaderboards.top_actors_json(*_load(spark, root))


def actor_popularity_table(spark, root):
    return leaderboards.actor_popularity_table(*_load(spark, root))


def top_directors_by_popularity(spark, root):
    return leaderboards.top_directors_by_popularity(*_load(spark, root))


def top_actors_by_revenue(spark, root):
    return leaderboards.top_actors_by_revenue(*_load(spark, root))


def director_profit_leaderboard(spark, root):
    return leaderboards.director_profit_leaderboard(*_load(spark, root))


def decade_top_actors(spark, root):
    return leaderboards.decade_top_actors(*_load(spark, root))


# Partnerships and matches -------------------------------------------------

def actor_director_partnership(spark, root):
    return partnerships.actor_director_partnership(*_load(spark, root))


def actor_director_revenue_table(spark, root):
    return partnerships.actor_director_revenue_table(*_load(spark, root))


def most_profitable_partnership(spark, root):
    return partnerships.most_profitable_partnership(*_load(spark, root))


def coactor_partnership(spark, root):
    return partnerships.coactor_partnership(*_load(spark, root))


def coactor_vote_table(spark, root):
    return partnerships.coactor_vote_table(*_load(spark, root))


def best_rated_coactors(spark, root):
    return partnerships.best_rated_coactors(*_load(spark, root))


def actor_filmography(spark, root):
    g, _ = _load(spark, root)
    return matches.actor_filmography(g)


def director_filmography(spark, root):
    g, _ = _load(spark, root)
    return matches.director_filmography(g)


def actor_director_pairs(spark, root):
    g, _ = _load(spark, root)
    return partnerships.actor_director_pairs(g)


def coactor_pairs(spark, root):
    g, _ = _load(spark, root)
    return partnerships.coactor_pairs(g)


def actor_credits_with_metadata(spark, root):
    return matches.actor_credits_with_metadata(*_load(spark, root))


# Data quality -------------------------------------------------------------

def duplicate_metadata_keys(spark, root):
    _, meta = _load(spark, root)
    return quality.duplicate_metadata_keys(meta)


def films_missing_metadata(spark, root):
    g, meta = _load(spark, root)
    return quality.films_missing_metadata(g.movies, meta)


def orphan_metadata(spark, root):
    g, meta = _load(spark, root)
    return quality.orphan_metadata(g.movies, meta)


def dangling_credits(spark, root):
    g, _ = _load(spark, root)
    return quality.dangling_credits(g)


def credit_label_mismatch(spark, root):
    g, _ = _load(spark, root)
    return quality.credit_label_mismatch(g)


def duplicate_person_nodes(spark, root):
    g, _ = _load(spark, root)
    return quality.duplicate_person_nodes(g.persons)


def repeated_credits(spark, root):
    g, _ = _load(spark, root)
    return quality.repeated_credits(g.credits)


def metadata_column_profile(spark, root):
    _, meta = _load(spark, root)
    return quality.metadata_column_profile(meta)


def malformed_imdb_keys(spark, root):
    g, meta = _load(spark, root)
    return quality.malformed_imdb_keys(g.movies, meta)


# Profiles -----------------------------------------------------------------

def person_credit_degree(spark, root):
    g, _ = _load(spark, root)
    return profiles.person_credit_degree(g)


def self_directed_credits(spark, root):
    g, _ = _load(spark, root)
    return profiles.self_directed_credits(g)


def director_favorite_actor(spark, root):
    g, _ = _load(spark, root)
    return profiles.director_favorite_actor(g)


def cast_size_histogram(spark, root):
    g, _ = _load(spark, root)
    return profiles.cast_size_histogram(g)


def film_summary(spark, root):
    return profiles.film_summary(*_load(spark, root))


def actor_summary_by_node(spark, root):
    return profiles.actor_summary_by_node(*_load(spark, root))


def actor_career_span(spark, root):
    g, _ = _load(spark, root)
    return profiles.actor_career_span(g)


def yearly_film_stats(spark, root):
    return profiles.yearly_film_stats(*_load(spark, root))


# Co-actor network ---------------------------------------------------------

def coactor_graph(spark, root):
    g, _ = _load(spark, root)
    return network.coactor_graph(g)


def distinct_coactor_counts(spark, root):
    g, _ = _load(spark, root)
    return network.distinct_coactor_counts(g)


def approx_distinct_coactors(spark, root):
    g, _ = _load(spark, root)
    return network.approx_distinct_coactors(g)


def coactor_triangles(spark, root):
    g, _ = _load(spark, root)
    return network.coactor_triangles(g)


def similar_actors(spark, root):
    g, _ = _load(spark, root)
    return network.similar_actors(g)


def coactor_components(spark, root):
    g, _ = _load(spark, root)
    return network.coactor_components(g)


def degrees_of_separation(spark, root, source_node=None):
    g, _ = _load(spark, root)
    if source_node is None:
        source_node = network.first_actor_node(g)
    return network.degrees_of_separation(g, source_node)


def coactor_pagerank(spark, root):
    g, _ = _load(spark, root)
    return network.coactor_pagerank(g)


def coactor_communities(spark, root):
    g, _ = _load(spark, root)
    return network.coactor_communities(g)


# Estimates ----------------------------------------------------------------

def approx_median_vote_by_director(spark, root):
    return estimates.approx_median_vote_by_director(*_load(spark, root))


def approx_revenue_quantiles_by_year(spark, root):
    g, meta = _load(spark, root)
    return estimates.approx_revenue_quantiles_by_year(g.movies, meta)


def approx_heavy_actors(spark, root):
    g, _ = _load(spark, root)
    return estimates.approx_heavy_actors(g.credits)


def revenue_budget_fit(spark, root):
    _, meta = _load(spark, root)
    return estimates.revenue_budget_fit(meta)


# Metadata feed ------------------------------------------------------------

def load_metadata_csv(spark, root, out_path=None, csv_path=None):
    """Type every raw record and write the result as a table.

    The records are those of the CSV files under ``csv_path``, each read by its own
    header, or, without it, of the stored feed.
    """
    apply_recommended(spark)
    records = read_csv_by_header(spark, csv_path) if csv_path else read_feed(spark, root)
    out_path = out_path or work_dir(spark, "metadata_typed")
    version = write_version(feed.type_records(records), out_path)
    return read_version(spark, out_path, version)


def validate_metadata_feed(spark, root, out_path=None):
    """Write the quarantine of failing records and return it."""
    apply_recommended(spark)
    out_path = out_path or work_dir(spark, "metadata_quarantine")
    version = write_version(feed.quarantine(read_feed(spark, root)), out_path)
    return read_version(spark, out_path, version)


def apply_metadata_feed(spark, table_path, records, quarantine_path):
    """Merge valid ``records`` into the table at ``table_path`` as a new version.

    Invalid records are written to ``quarantine_path``.  Returns the new
    version of the table.
    """
    write_version(feed.quarantine(records), quarantine_path)
    current = read_latest(spark, table_path, METADATA_SCHEMA)
    merged = feed.upsert(current, records)
    version = write_version(merged, table_path)
    return read_version(spark, table_path, version, METADATA_SCHEMA)


def upsert_metadata_feed(spark, root, table_path=None):
    """Copy the metadata table to ``table_path`` and merge the whole feed in."""
    apply_recommended(spark)
    base = table_path or work_dir(spark, "metadata_table")
    if not versions(spark, base):
        write_version(read_metadata(spark, root), base)
    return apply_metadata_feed(spark, base, read_feed(spark, root),
                               f"{base}_quarantine")


def refresh_person_answers(spark, root, csv_path, table_path=None, answers_path=None):
    """Merge the CSV files under ``csv_path`` into the metadata table at ``table_path`` and
    return every actor and director name whose answers change.

    The table is a copy of the stored one where ``table_path`` holds none yet.  Invalid
    records are written beside it.  New answers are written as JSON under ``answers_path``,
    in a folder for each question.
    """
    apply_recommended(spark)
    table_path = table_path or work_dir(spark, "metadata_table")
    answers_path = answers_path or work_dir(spark, "changed_answers")
    if not versions(spark, table_path):
        write_version(read_metadata(spark, root), table_path)
    before = read_latest(spark, table_path, METADATA_SCHEMA)
    records = conform(read_csv_by_header(spark, csv_path), FEED_SCHEMA)
    after = apply_metadata_feed(spark, table_path, records, f"{table_path}_quarantine")
    version = write_version(refresh.changed_answers(read_graph(spark, root), before, after),
                            f"{answers_path}/changes")
    changed = read_version(spark, f"{answers_path}/changes", version)
    refresh.answers_as_json(changed).write.partitionBy("question").text(
        f"{answers_path}/json/version={version}")
    return changed


def metadata_change_history(spark, root, history_path=None):
    """Append new versions of each film's metadata and return the history.

    The stored table keeps every accepted version once, with its arrival
    fields; validity intervals are derived when the history is read.
    """
    apply_recommended(spark)
    history_path = history_path or work_dir(spark, "metadata_history")
    candidates = feed.accepted_records(read_feed(spark, root)).select(
        F.col("key").alias("imdb_id"), "changed_at", "received_at", "file_name",
        "line_no", *feed.MEASURE_FIELDS)
    ident = ["imdb_id", "changed_at", "received_at", "file_name", "line_no"]
    if versions(spark, history_path):
        stored = read_latest(spark, history_path)
        fresh = candidates.dropDuplicates(ident).join(stored.select(*ident), ident,
                                                      "left_anti")
        table = stored.unionByName(fresh)
    else:
        table = candidates.dropDuplicates(ident)
    version = write_version(table, history_path)
    stored = read_version(spark, history_path, version)
    return feed.history_from_versions(stored)


def monthly_top_actors(spark, root):
    return monthly.monthly_top_actors(*_load(spark, root), read_feed(spark, root))


def dedupe_feed_deliveries(spark, root):
    apply_recommended(spark)
    return feed.first_deliveries(read_feed(spark, root))


# Graph snapshot -----------------------------------------------------------

def load_graph_snapshot(spark, root, target_root=None):
    """Load the export under ``root`` into typed tables; return kept credits."""
    apply_recommended(spark)
    target_root = target_root or work_dir(spark, "graph_snapshot")
    return snapshot_load.load_graph_snapshot(spark, root, target_root).credits


def link_films_to_metadata(spark, root, out_path=None):
    """Write the links between film nodes and metadata rows as a table and return it."""
    g, meta = _load(spark, root)
    out_path = out_path or work_dir(spark, "film_links")
    version = write_version(linking.link_films_to_metadata(g.movies, meta), out_path)
    return read_version(spark, out_path, version)


def film_catalogue(spark, root, out_path=None):
    """Write one settled record per film, and the film of every film node, as tables under
    ``out_path``; return the records."""
    g, meta = _load(spark, root)
    out_path = out_path or work_dir(spark, "film_catalogue")
    links = catalogue.linked_rows(g.movies, meta)
    version = write_version(catalogue.films_of_nodes(g.movies, links), f"{out_path}/nodes")
    films = read_version(spark, f"{out_path}/nodes", version)
    version = write_version(catalogue.film_catalogue(films, links), f"{out_path}/films")
    return read_version(spark, f"{out_path}/films", version)


def film_text_index(spark, root, out_path=None):
    """Write the weighted word index of titles and plots as a table and return it."""
    g, meta = _load(spark, root)
    out_path = out_path or work_dir(spark, "film_text_index")
    version = write_version(search.film_text_index(g.movies, meta), out_path)
    return read_version(spark, out_path, version)


def merge_person_nodes(spark, root, out_path=None):
    """Write persons merged from their nodes, and credits moved to them, as tables under
    ``out_path``; return the credits."""
    g, _ = _load(spark, root)
    out_path = out_path or work_dir(spark, "merged_graph")
    version = write_version(linking.merged_persons(g.persons), f"{out_path}/persons")
    people = read_version(spark, f"{out_path}/persons", version, PERSONS_SCHEMA)
    version = write_version(linking.merged_credits(g, people), f"{out_path}/credits")
    return read_version(spark, f"{out_path}/credits", version)


# Recommendations ----------------------------------------------------------

def recommend_films(spark, root):
    g, _ = _load(spark, root)
    return recommendations.recommend_films(g)


# Rating model -------------------------------------------------------------

def vote_from_cast_model(spark, root):
    return model.vote_from_cast_model(*_load(spark, root))
