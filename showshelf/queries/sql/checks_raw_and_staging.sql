WITH counts (table_name, checks) AS (
    SELECT 'dim_anime', [
        ('anime_id', 'not_null', count(*) - count(anime_id)),
        ('title', 'not_null', count(*) - count(title)),
        ('anime_id', 'unique', count(anime_id) - count(DISTINCT anime_id))
    ] FROM ${title_list_load}
    UNION ALL
    SELECT 'raw_descriptions', [
        ('anime_id', 'not_null', count(*) - count(anime_id)),
        ('title', 'not_null', count(*) - count(title)),
        ('status', 'not_null', count(*) - count(status)),
        ('popularity', 'not_null', count(*) - count(popularity)),
        ('image_url', 'not_null', count(*) - count(image_url)),
        ('anime_type', 'not_null', count(*) - count(anime_type)),
        ('anime_id', 'unique', count(anime_id) - count(DISTINCT anime_id))
    ] FROM raw_descriptions
    UNION ALL
    SELECT 'stg_descriptions', [
        ('anime_id', 'not_null', count(*) - count(anime_id)),
        ('title', 'not_null', count(*) - count(title)),
        ('status', 'not_null', count(*) - count(status)),
        ('popularity_rank', 'not_null', count(*) - count(popularity_rank)),
        ('image_url', 'not_null', count(*) - count(image_url)),
        ('anime_type', 'not_null', count(*) - count(anime_type)),
        ('anime_id', 'unique', count(anime_id) - count(DISTINCT anime_id))
    ] FROM ${stage_descriptions}
    UNION ALL
    SELECT 'raw_statistics', [
        ('anime_id', 'not_null', count(*) - count(anime_id)),
        ('watching', 'not_null', count(*) - count(watching)),
        ('completed', 'not_null', count(*) - count(completed)),
        ('on_hold', 'not_null', count(*) - count(on_hold)),
        ('dropped', 'not_null', count(*) - count(dropped)),
        ('plan_to_watch', 'not_null', count(*) - count(plan_to_watch)),
        ('total', 'not_null', count(*) - count(total)),
        ('anime_id', 'unique', count(anime_id) - count(DISTINCT anime_id))
    ] FROM raw_statistics
    UNION ALL
    SELECT 'stg_statistics', [
        ('anime_id', 'not_null', count(*) - count(anime_id)),
        ('watching', 'not_null', count(*) - count(watching)),
        ('completed', 'not_null', count(*) - count(completed)),
        ('on_hold', 'not_null', count(*) - count(on_hold)),
        ('dropped', 'not_null', count(*) - count(dropped)),
        ('plan_to_watch', 'not_null', count(*) - count(plan_to_watch)),
        ('total', 'not_null', count(*) - count(total)),
        ('anime_id', 'unique', count(anime_id) - count(DISTINCT anime_id))
    ] FROM raw_statistics
    UNION ALL
    SELECT 'raw_characters', [
        ('anime_id', 'not_null', count(*) - count(anime_id)),
        ('character_id', 'not_null', count(*) - count(character_id)),
        ('name', 'not_null', count(*) - count(name)),
        ('character_id', 'unique', count(character_id) - count(DISTINCT character_id))
    ] FROM raw_characters
    UNION ALL
    SELECT 'stg_characters', [
        ('anime_id', 'not_null', count(*) - count(anime_id)),
        ('character_id', 'not_null', count(*) - count(character_id)),
        ('name', 'not_null', count(*) - count(name)),
        ('image_url', 'not_null', count(*) - count(image_url)),
        ('character_id', 'unique', count(character_id) - count(DISTINCT character_id))
    ] FROM raw_characters
    UNION ALL
    SELECT 'raw_episodes', [
        ('anime_id', 'not_null', count(*) - count(anime_id)),
        ('episode_id', 'not_null', count(*) - count(episode_id)),
        ('anime_id', 'positive', count(*) FILTER (anime_id <= 0)),
        ('episode_id', 'positive', count(*) FILTER (episode_id <= 0)),
        ('episode_id', 'unique', count(episode_id) - count(DISTINCT episode_id))
    ] FROM raw_episodes
    UNION ALL
    SELECT 'stg_episodes', [
        ('anime_id', 'not_null', count(*) - count(anime_id)),
        ('episode_id', 'not_null', count(*) - count(episode_id)),
        ('is_filler', 'not_null', count(*) - count(is_filler)),
        ('anime_id', 'positive', count(*) FILTER (anime_id <= 0)),
        ('episode_id', 'positive', count(*) FILTER (episode_id <= 0)),
        ('episode_id', 'unique', count(episode_id) - count(DISTINCT episode_id))
    ] FROM (SELECT *, filler AS is_filler FROM raw_episodes)
)
SELECT table_name, c[1] AS column_name, c[2] AS check_name, c[3] AS failing_rows, c[3] = 0 AS passed
FROM (SELECT table_name, unnest(checks) AS c FROM counts)
