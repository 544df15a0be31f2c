WITH counts (table_name, checks) AS (
    SELECT 'int_episode_agg', [
        ('anime_id', 'not_null', count(*) - count(anime_id)),
        ('total_episodes', 'not_null', count(*) - count(total_episodes)),
        ('scored_episodes', 'not_null', count(*) - count(scored_episodes)),
        ('filler_count', 'not_null', count(*) - count(filler_count)),
        ('filler_pct', 'not_null', count(*) - count(filler_pct)),
        ('anime_id', 'unique', count(anime_id) - count(DISTINCT anime_id)),
        ('total_episodes', 'positive', count(*) FILTER (total_episodes <= 0)),
        ('scored_episodes', 'non_negative', count(*) FILTER (scored_episodes < 0)),
        ('filler_count', 'non_negative', count(*) FILTER (filler_count < 0))
    ] FROM ${episode_summary}
    UNION ALL
    SELECT 'int_anime_base', [
        ('anime_id', 'not_null', count(*) - count(anime_id)),
        ('title', 'not_null', count(*) - count(title)),
        ('anime_id', 'unique', count(anime_id) - count(DISTINCT anime_id)),
        ('anime_type', 'accepted_values',
         count(*) FILTER (anime_type NOT IN ('TV', 'Movie', 'OVA', 'ONA', 'Special', 'Music')))
    ] FROM ${mart_anime}
    UNION ALL
    SELECT 'mart_anime', [
        ('anime_id', 'not_null', count(*) - count(anime_id)),
        ('title', 'not_null', count(*) - count(title)),
        ('anime_id', 'unique', count(anime_id) - count(DISTINCT anime_id)),
        ('anime_type', 'accepted_values',
         count(*) FILTER (anime_type NOT IN ('TV', 'Movie', 'OVA', 'ONA', 'Special', 'Music'))),
        ('status', 'accepted_values',
         count(*) FILTER (status NOT IN ('Finished Airing', 'Currently Airing', 'Not yet aired')))
    ] FROM ${mart_anime}
    UNION ALL
    SELECT 'mart_episodes', [
        ('anime_id', 'not_null', count(*) - count(anime_id)),
        ('anime_title', 'not_null', count(*) - count(anime_title)),
        ('episode_id', 'not_null', count(*) - count(episode_id)),
        ('is_filler', 'not_null', count(*) - count(is_filler)),
        ('episode_id', 'unique', count(episode_id) - count(DISTINCT episode_id))
    ] FROM ${mart_episodes}
    UNION ALL
    SELECT 'mart_characters', [
        ('anime_id', 'not_null', count(*) - count(anime_id)),
        ('anime_title', 'not_null', count(*) - count(anime_title)),
        ('character_id', 'not_null', count(*) - count(character_id)),
        ('name', 'not_null', count(*) - count(name)),
        ('image_url', 'not_null', count(*) - count(image_url)),
        ('character_id', 'unique', count(character_id) - count(DISTINCT character_id))
    ] FROM ${mart_characters}
)
SELECT table_name, c[1] AS column_name, c[2] AS check_name, c[3] AS failing_rows, c[3] = 0 AS passed
FROM (SELECT table_name, unnest(checks) AS c FROM counts)
