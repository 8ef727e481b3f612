"""Show-graph jobs against DuckDB reference SQL on the sf0.01 tables."""

import pytest

from tessera.plans import show, show_sql
from tests.compare import assert_same

CASES = [
    ("load_episodes", show_sql.LOAD_EPISODES_SQL),
    ("season_links", show_sql.SEASON_LINKS_SQL),
    ("next_episode_links", show_sql.NEXT_EPISODE_LINKS_SQL),
    ("load_appearances", show_sql.LOAD_APPEARANCES_SQL),
    ("cast_register", show_sql.CAST_REGISTER_SQL),
    ("load_topics", show_sql.LOAD_TOPICS_SQL),
    ("load_users", show_sql.LOAD_USERS_SQL),
    ("link_user_favorites", show_sql.LINK_USER_FAVORITES_SQL),
    ("load_friendships", show_sql.LOAD_FRIENDSHIPS_SQL),
    ("load_references", show_sql.LOAD_REFERENCES_SQL),
    ("reference_episode_links", show_sql.REFERENCE_EPISODE_LINKS_SQL),
    ("load_people", show_sql.LOAD_PEOPLE_SQL),
    ("all_nodes", show_sql.ALL_NODES_SQL),
    ("detach_delete_users", show_sql.DETACH_DELETE_USERS_SQL),
    ("episode_count", show_sql.EPISODE_COUNT_SQL),
    ("episode_lookup", show_sql.EPISODE_LOOKUP_SQL),
    ("next_id_pairs", show_sql.NEXT_ID_PAIRS_SQL),
    ("episode_gaps", show_sql.EPISODE_GAPS_SQL),
    ("same_day_episodes", show_sql.SAME_DAY_EPISODES_SQL),
    ("longest_single_gap", show_sql.LONGEST_SINGLE_GAP_SQL),
    ("longest_five_episode_span", show_sql.LONGEST_FIVE_EPISODE_SPAN_SQL),
    ("longest_wait_between_seasons", show_sql.LONGEST_WAIT_BETWEEN_SEASONS_SQL),
    ("episodes_per_season", show_sql.EPISODES_PER_SEASON_SQL),
    ("most_viewed_episode", show_sql.MOST_VIEWED_EPISODE_SQL),
    ("most_referenced_episodes", show_sql.MOST_REFERENCED_EPISODES_SQL),
    ("never_referenced_episodes", show_sql.NEVER_REFERENCED_EPISODES_SQL),
    ("reference_chain_matches", show_sql.REFERENCE_CHAIN_MATCHES_SQL),
    ("reachable_episodes", show_sql.REACHABLE_EPISODES_SQL),
    ("never_costarred_actors", show_sql.NEVER_COSTARRED_ACTORS_SQL),
    ("writer_topic_counts", show_sql.WRITER_TOPIC_COUNTS_SQL),
    ("cowriter_topic_pairs", show_sql.COWRITER_TOPIC_PAIRS_SQL),
    ("episodes_with_many_writers", show_sql.EPISODES_WITH_MANY_WRITERS_SQL),
    ("episodes_with_topic", show_sql.EPISODES_WITH_TOPIC_SQL),
    ("user_interest_names", show_sql.USER_INTEREST_NAMES_SQL),
    ("topic_inverse_weights", show_sql.TOPIC_INVERSE_WEIGHTS_SQL),
    ("similar_episodes", show_sql.SIMILAR_EPISODES_SQL),
    ("friend_neighbors", show_sql.FRIEND_NEIGHBORS_SQL),
    ("exact_hop_paths", show_sql.EXACT_HOP_PATHS_SQL),
    ("friend_paths_within_hops", show_sql.FRIEND_PATHS_WITHIN_HOPS_SQL),
    ("path_topic_lists", show_sql.PATH_TOPIC_LISTS_SQL),
    ("friend_topic_histogram", show_sql.FRIEND_TOPIC_HISTOGRAM_SQL),
    ("top_friend_topic", show_sql.TOP_FRIEND_TOPIC_SQL),
    ("topic_histogram_by_depth", show_sql.TOPIC_HISTOGRAM_BY_DEPTH_SQL),
    ("global_top_friend_topic", show_sql.GLOBAL_TOP_FRIEND_TOPIC_SQL),
    ("friend_topic_weights", show_sql.FRIEND_TOPIC_WEIGHTS_SQL),
    ("episodes_for_top_topic", show_sql.EPISODES_FOR_TOP_TOPIC_SQL),
    ("favorite_episode_scores", show_sql.FAVORITE_EPISODE_SCORES_SQL),
    ("recommend_episodes", show_sql.RECOMMEND_EPISODES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf001, name, sql):
    assert_same(getattr(show, name)(spark, sf001), sf001, sql)


def test_weighted_similar_episodes(spark, sf001):
    assert_same(show.weighted_similar_episodes(spark, sf001), sf001, show_sql.WEIGHTED_SIMILAR_EPISODES_SQL)


def test_suggest_friends_against_enumeration(spark, sf0001):
    assert_same(show.suggest_friends(spark, sf0001), sf0001, show_sql.SUGGEST_FRIENDS_SMALL_SQL)
