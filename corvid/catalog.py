"""The analyses bound to the raw tables.

Every function here takes a session and the folder holding the raw Parquet
tables (``movie_ratings.parquet`` and so on) and returns the result of one
analysis over the whole tables.  Most run only when the caller acts on the
result; ranks, size-checked lookups, graph rounds, the rating model, merged
tables and streams run jobs on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.jobs.batch import merge_latest_ratings, merge_movie_stats
from corvid.operators import graph as graph_ops
from corvid.plans import (customers, documents, embeddings, events, graph, movies, pages, people, purchases, ratings, recommend, samples,
                          similar, text, viewers, weather)
from corvid.session import scratch_path
from corvid.sources.clustered import read_clustered, write_clustered
from corvid.sources.snapshots import merge_snapshot, read_snapshot
from corvid.sources.staging import stage
from corvid.sources.tables import load_table
from corvid.streaming import analyses as streams
from corvid.streaming import sessions
from corvid.streaming.runner import (read_result, run_appending, run_closing_windows,
                                     run_upserting, table_stream)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


# --- movie ratings, raw export ------------------------------------------------

def movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated movie: ratings with a user, rounded mean, distinct users,
    with title and release year split apart."""
    return movies.movie_stats(_t(spark, tables_dir, "movie_ratings"),
                              _t(spark, tables_dir, "movie_titles"))


def movie_stats_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``movie_stats`` with a tidy title and an integer release year."""
    return movies.movie_stats_clean(_t(spark, tables_dir, "movie_ratings"),
                                    _t(spark, tables_dir, "movie_titles"))


def popular_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows and unrounded mean per movie, most rated first."""
    return movies.popular_movies(spark, _t(spark, tables_dir, "movie_ratings"))


def movie_ratings_titled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null ratings and rounded mean per movie with its full title."""
    return movies.movie_ratings_titled(_t(spark, tables_dir, "movie_ratings"),
                                       _t(spark, tables_dir, "movie_titles"))


def strict_title_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``movie_ratings_titled`` that fails when a rated movie has no title."""
    return movies.movie_ratings_titled(_t(spark, tables_dir, "movie_ratings"),
                                       _t(spark, tables_dir, "movie_titles"), strict=True)


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per rating value, by rating."""
    return movies.rating_histogram(_t(spark, tables_dir, "movie_ratings"))


def title_year_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie-list row with the year split off its title."""
    return movies.title_year_split(_t(spark, tables_dir, "movie_titles"))


def most_rated_movies_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most rated movies with their mean rating."""
    return movies.most_rated_movies(_t(spark, tables_dir, "movie_ratings"), 10)


def distinct_movie_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct rated movie ids."""
    return movies.distinct_movie_count(_t(spark, tables_dir, "movie_ratings"))


def approx_distinct_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per movie."""
    return movies.approx_distinct_viewers(_t(spark, tables_dir, "movie_ratings"))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rating per movie."""
    return movies.approx_rating_quantiles(_t(spark, tables_dir, "movie_ratings"))


def unmatched_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie ids found only in the ratings or only in the movie list."""
    return movies.unmatched_movies(_t(spark, tables_dir, "movie_ratings"),
                                   _t(spark, tables_dir, "movie_titles"))


# --- people ---------------------------------------------------------------------

def avg_friends_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded mean friend count per age."""
    return people.avg_friends_by_age(_t(spark, tables_dir, "friend_profiles"))


def avg_friends_by_age_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean friend count per age to two decimals, by age."""
    return people.avg_friends_by_age_rounded(_t(spark, tables_dir, "friend_profiles"))


def teen_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People aged 13 to 19, youngest first."""
    return people.people_in_age_range(spark, _t(spark, tables_dir, "friend_profiles"), 13, 19)


def people_ingest_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, checked people, one row per id."""
    return people.people_ingest_validate(_t(spark, tables_dir, "friend_profiles"))


def friends_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend counts per ten-year age band over checked people."""
    return people.friends_by_age_band(people_ingest_validate(spark, tables_dir))


def friends_age_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of friends against age over checked people."""
    return people.friends_age_regression(people_ingest_validate(spark, tables_dir))


# --- purchases ------------------------------------------------------------------

def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spend per customer, largest first."""
    return purchases.customer_spend(_t(spark, tables_dir, "purchase_records"))


def purchases_ingest_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, checked purchases in cents, repeats removed."""
    return purchases.purchases_ingest_validate(_t(spark, tables_dir, "purchase_records"))


def customer_spend_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers ranked by exact spend with their share of all spend."""
    return purchases.customer_spend_ranked(purchases_ingest_validate(spark, tables_dir))


def customer_item_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct items, total and top-item share of spend per customer."""
    return purchases.customer_item_concentration(purchases_ingest_validate(spark, tables_dir))


def purchase_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases over a hundred times what the customer usually pays."""
    return purchases.purchase_outliers(purchases_ingest_validate(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four groups of customers by how often they buy and how much they spend."""
    return customers.customer_segments(purchases_ingest_validate(spark, tables_dir))


def item_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which items customers tend to buy who also bought certain others."""
    return customers.item_association_rules(purchases_ingest_validate(spark, tables_dir))


# --- weather --------------------------------------------------------------------

def station_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest and lowest temperature per station with their measures."""
    return weather.station_extremes(_t(spark, tables_dir, "station_readings"))


def station_measure_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest TMIN and highest TMAX per station."""
    return weather.station_measure_extremes(_t(spark, tables_dir, "station_readings"))


def station_min_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest TMIN per station in raw tenths."""
    return weather.station_min_temp(_t(spark, tables_dir, "station_readings"))


def station_min_max_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest TMAX and lowest TMIN per station side by side."""
    return weather.station_min_max_outer(_t(spark, tables_dir, "station_readings"))


def station_value_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted Celsius readings per station and temperature measure."""
    return weather.station_value_lists(_t(spark, tables_dir, "station_readings"))


def weather_global_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest temperature over all stations."""
    return weather.weather_global_extremes(_t(spark, tables_dir, "station_readings"))


def any_field_temperature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with 'TMIN' or 'TMAX' in any text field."""
    return weather.any_field_temperature_rows(_t(spark, tables_dir, "station_readings"))


def weather_ingest_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked daily observations, repeats removed."""
    return weather.weather_ingest_validate(_t(spark, tables_dir, "station_readings"))


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date span and rows per measure of each station's checked observations."""
    return weather.station_coverage(weather_ingest_validate(spark, tables_dir))


def station_daily_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature range per station."""
    return weather.station_daily_range(weather_ingest_validate(spark, tables_dir))


def station_monthly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest TMIN and highest TMAX per station and month."""
    return weather.station_monthly_extremes(weather_ingest_validate(spark, tables_dir))


def station_precipitation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly precipitation total and wet days per station."""
    return weather.station_precipitation_totals(weather_ingest_validate(spark, tables_dir))


def station_gap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without checked readings inside each station's span."""
    return weather.station_gap_days(weather_ingest_validate(spark, tables_dir))


def station_yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope of each station's yearly mean TMAX."""
    return weather.station_yearly_trend(weather_ingest_validate(spark, tables_dir))


def station_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TMAX readings over three deviations from their station-month mean."""
    return weather.station_anomaly_days(weather_ingest_validate(spark, tables_dir))


def station_daily_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All measures of a station's day side by side, merged into a stored table
    keyed by station and day."""
    daily = weather.station_daily_table(weather_ingest_validate(spark, tables_dir))
    root = scratch_path(spark, "station-days")
    merge_snapshot(spark, root, daily, ["station_id", "obs_date"], 0)
    return read_snapshot(spark, root, daily.schema)


def station_readings_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked readings read back from a table laid out by station and by day."""
    readings = weather_ingest_validate(spark, tables_dir)
    root = scratch_path(spark, "clustered-readings")
    write_clustered(readings, root, "station_id", "obs_date")
    return read_clustered(spark, root, readings.schema)


# --- movie ratings, checked ------------------------------------------------------

def ratings_ingest_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, repeat-free valid ratings."""
    return ratings.ratings_ingest_validate(_t(spark, tables_dir, "movie_ratings"))


def ratings_rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rating rows per first failed check."""
    return ratings.ratings_rejection_summary(_t(spark, tables_dir, "movie_ratings"))


def _current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _t(spark, tables_dir, "movie_ratings")
    valid, _ = ratings.validate_ratings(raw)
    return ratings.latest_ratings(valid, raw.count())


def _merged_table(spark: SparkSession, tables_dir: str, merge, table: str, result, batches: int = 3) -> DataFrame:
    """The keyed table that merging the checked ratings batch by batch leaves;
    its rows look like those of ``result``."""
    valid = stage(ratings_ingest_validate(spark, tables_dir), "valid-ratings")
    root = scratch_path(spark, "merged")
    part = F.pmod(F.xxhash64(*valid.columns), F.lit(batches))
    for k in range(batches):
        merge(spark, valid.where(part == k), root, k)
    return read_snapshot(spark, f"{root}/{table}", result(valid).schema)


def ratings_latest_per_user_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current rating of every (user, movie), as merging the ratings in
    batches into a stored table leaves it."""
    return _merged_table(spark, tables_dir, merge_latest_ratings, "current", ratings.latest_ratings)


def movie_titles_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One title row per movie id."""
    return ratings.movie_titles_clean(_t(spark, tables_dir, "movie_titles"))


def movie_titles_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with and without accents."""
    return ratings.movie_titles_folded(movie_titles_clean(spark, tables_dir))


def movie_rating_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty random current ratings per movie, recent ones more likely."""
    return samples.movie_rating_sample(_current_ratings(spark, tables_dir), 20)


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of movies that many common users rate alike."""
    return similar.similar_movies(stage(_current_ratings(spark, tables_dir), "current-ratings"))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, movies, mean and time span per user."""
    return ratings.user_activity_summary(ratings_ingest_validate(spark, tables_dir))


def monthly_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, users, movies and mean per calendar month."""
    return ratings.monthly_rating_counts(ratings_ingest_validate(spark, tables_dir),
                                         _t(spark, tables_dir, "movie_ratings").count())


def movie_rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings per half-star value per movie."""
    return ratings.movie_rating_distribution(ratings_ingest_validate(spark, tables_dir))


def top_movies_min_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-rated movies with at least 100 valid ratings."""
    return ratings.top_movies_min_votes(ratings_ingest_validate(spark, tables_dir),
                                        movie_titles_clean(spark, tables_dir), 100)


def movie_bias_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped per-movie rating bias over current ratings."""
    return ratings.movie_bias_baseline(_current_ratings(spark, tables_dir), 25.0)


def ratings_by_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movies, ratings and mean per release year."""
    return ratings.ratings_by_release_year(ratings_ingest_validate(spark, tables_dir),
                                           movie_titles_clean(spark, tables_dir))


def movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unrated movies per user from a low-rank model of current ratings."""
    return recommend.movie_recommendations(_current_ratings(spark, tables_dir), 10)


def genre_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titled movies, valid ratings and mean rating per genre."""
    return ratings.genre_rating_summary(ratings_ingest_validate(spark, tables_dir),
                                        movie_titles_clean(spark, tables_dir))


def movie_title_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie ids sharing one cleaned title and release year."""
    return ratings.movie_title_duplicates(movie_titles_clean(spark, tables_dir))


def user_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each user's first and latest ten current ratings."""
    return ratings.user_rating_drift(_current_ratings(spark, tables_dir), 10)


def movie_stats_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-movie summary that merging every batch of checked ratings
    leaves; equal to one batch over the whole input."""
    return _merged_table(spark, tables_dir, merge_movie_stats, "summary", ratings.movie_stats_summary)


def rating_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the rating model on each user's latest ratings, beside two
    simple baselines."""
    return recommend.rating_model_evaluation(_current_ratings(spark, tables_dir))


def user_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's ratings per genre against their own mean."""
    return viewers.user_genre_profile(_current_ratings(spark, tables_dir),
                                      movie_titles_clean(spark, tables_dir))


def user_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new users who still rate in later months."""
    return viewers.user_cohort_retention(ratings_ingest_validate(spark, tables_dir))


def user_rating_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sittings in which a user rates movies one after another."""
    return viewers.user_rating_sessions(ratings_ingest_validate(spark, tables_dir))


# --- co-appearance graph ----------------------------------------------------------

def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree of every head node, counted as neighbour tokens."""
    return graph_ops.line_degrees(_t(spark, tables_dir, "graph_lines"))


def node_degrees_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node degrees with stray spaces ignored."""
    return graph_ops.line_degrees_trimmed(_t(spark, tables_dir, "graph_lines"))


def graph_names_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per node id."""
    return graph.clean_names(_t(spark, tables_dir, "graph_names"))


def most_connected_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The node of highest degree with its name."""
    return graph.most_connected_node(node_degrees(spark, tables_dir),
                                     _t(spark, tables_dir, "graph_names"))


def most_connected_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The announcement line of the most connected node."""
    return graph.most_connected_message(most_connected_node(spark, tables_dir))


def least_connected_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nodes tied at the lowest degree, with their names."""
    return graph.least_connected_nodes(node_degrees(spark, tables_dir),
                                       _t(spark, tables_dir, "graph_names"))


def min_degree_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest degree and how many nodes have it."""
    return graph.min_degree_summary(node_degrees(spark, tables_dir))


def graph_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed edges with multiplicities."""
    return graph_ops.edge_list(_t(spark, tables_dir, "graph_lines"))


def undirected_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct co-appearing nodes per node."""
    return graph_ops.undirected_degree(graph_ops.undirected_links(graph_edge_list(spark, tables_dir)))


def degrees_of_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hops from node '1' to every node it reaches."""
    return graph.hops_from_start(spark, _t(spark, tables_dir, "graph_lines"), "1")


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component label and size of every node."""
    return graph.components(_t(spark, tables_dir, "graph_lines"))


def graph_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every node."""
    return graph.ranks(_t(spark, tables_dir, "graph_lines"))


def graph_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles around every node and how closely its neighbours are linked."""
    return graph.triangles(_t(spark, tables_dir, "graph_lines"))


def graph_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core number of every linked node."""
    return graph.core_depths(_t(spark, tables_dir, "graph_lines"))


# --- book text --------------------------------------------------------------------

def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII word frequencies without stop words, most frequent first."""
    return text.word_count(_t(spark, tables_dir, "book_lines"))


def word_count_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unicode token frequencies, rarest first, with ASCII labels."""
    return text.word_count_unicode(_t(spark, tables_dir, "book_lines"))


def token_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of Unicode tokens, empty ones included."""
    return text.token_total(_t(spark, tables_dir, "book_lines"))


def bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent word-pair frequencies within lines."""
    return text.bigram_count(_t(spark, tables_dir, "book_lines"))


def hapax_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words occurring exactly once."""
    return text.hapax_words(_t(spark, tables_dir, "book_lines"))


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and distinct words per word length."""
    return text.word_length_histogram(_t(spark, tables_dir, "book_lines"))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent words with approximate counts."""
    return text.approx_top_words(_t(spark, tables_dir, "book_lines"), 100)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct Unicode words."""
    return text.approx_distinct_words(_t(spark, tables_dir, "book_lines"))


def spelling_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word the far more frequent words one typing slip away."""
    return text.spelling_candidates(_t(spark, tables_dir, "book_lines"))


# --- web pages and events -------------------------------------------------------------

def page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link of the stored pages with its full address and text."""
    return pages.page_links(_t(spark, tables_dir, "pages"))


def event_values_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with its user's latest earlier value of another type."""
    return events.event_values_as_of(_t(spark, tables_dir, "events"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every stored vector."""
    return embeddings.embedding_neighbours(_t(spark, tables_dir, "embeddings"))


def source_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines that pairs of document sources share."""
    return documents.source_overlap(_t(spark, tables_dir, "documents"))


# --- streams ------------------------------------------------------------------------
# Each stream reads its table as arriving files, runs until all available input
# is consumed, and returns the result table it maintains.  Work folders are new
# per run, under the session's checkpoint folder.

def _upserted(spark: SparkSession, name: str, aggregate: DataFrame, keys: list[str]) -> DataFrame:
    work = scratch_path(spark, name)
    run_upserting(aggregate, keys, f"{work}/table", f"{work}/checkpoint")
    return read_result(spark, f"{work}/table", aggregate.schema)


def stream_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running rows per rating value over the ratings stream."""
    src = table_stream(spark, tables_dir, "movie_ratings")
    return _upserted(spark, "stream_rating_histogram", streams.rating_histogram(src), ["rating"])


def stream_movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running rows and mean rating per movie over the ratings stream."""
    src = table_stream(spark, tables_dir, "movie_ratings")
    return _upserted(spark, "stream_movie_stats", streams.movie_stats(src), ["movie_id"])


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running ASCII word frequencies over the book-lines stream."""
    src = table_stream(spark, tables_dir, "book_lines")
    return _upserted(spark, "stream_word_count", streams.word_count(src), ["word"])


def stream_station_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running lowest TMIN and highest TMAX per station."""
    src = table_stream(spark, tables_dir, "station_readings")
    return _upserted(spark, "stream_station_extremes", streams.station_measure_extremes(src),
                     ["station_id", "measure"])


def stream_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total spend per customer."""
    src = table_stream(spark, tables_dir, "purchase_records")
    return _upserted(spark, "stream_customer_spend", streams.customer_spend(src), ["customer_id"])


def stream_hourly_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings per event-time hour, late rows included: each hour is
    written once it can no longer change, and the hours still open at the end
    of the input are emitted then."""
    work = scratch_path(spark, "stream_hourly_rating_counts")
    src = table_stream(spark, tables_dir, "movie_ratings")
    return run_closing_windows(streams.hourly_rating_counts(src), streams.open_hourly_counts,
                               f"{work}/out", f"{work}/checkpoint")


def stream_ratings_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw rating row once, in order of first arrival."""
    work = scratch_path(spark, "stream_ratings_dedupe")
    src = table_stream(spark, tables_dir, "movie_ratings")
    run_appending(streams.first_arrivals(src), f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(src.schema).parquet(f"{work}/out")


def stream_ratings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid ratings appended as they arrive (rejected rows go to a
    quarantine folder beside them)."""
    work = scratch_path(spark, "stream_ratings_ingest")
    src = table_stream(spark, tables_dir, "movie_ratings")
    typed = streams.typed_ratings(src)
    run_appending(typed, f"{work}/typed", f"{work}/checkpoint-typed")
    run_appending(streams.rejected_ratings(src), f"{work}/quarantine", f"{work}/checkpoint-quarantine")
    return spark.read.schema(typed.schema).parquet(f"{work}/typed")


def stream_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sittings of users over the ratings stream, corrected when ratings come late."""
    src = table_stream(spark, tables_dir, "movie_ratings")
    return _upserted(spark, "stream_user_sessions", sessions.user_sessions(src),
                     ["user_id", "session_start"]).where("n_ratings > 0")
