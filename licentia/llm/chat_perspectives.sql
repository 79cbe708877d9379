WITH turns AS (
    SELECT conv_id, role, coalesce(text, '') AS body, row_number() OVER (
        PARTITION BY conv_id ORDER BY turn NULLS LAST, role NULLS FIRST, md5(coalesce(text, ''))
    ) - 1 AS place
    FROM conversations
), participants AS (
    SELECT DISTINCT conv_id, role AS participant FROM conversations WHERE role <> 'system'
), messages AS (
    SELECT turns.conv_id, participant, place // 1024 AS part, place, role IS NOT DISTINCT FROM participant AS own,
        '<|im_start|>' || CASE
            WHEN own THEN 'assistant'
            WHEN role = 'system' THEN 'system'
            ELSE 'user' || coalesce(' name=' || regexp_replace(role, '[\x20\x09-\x0D]', '_', 'g'), '')
        END || chr(10) AS header,
        header || body || '<|im_end|>' || chr(10) AS message
    FROM turns JOIN participants ON turns.conv_id IS NOT DISTINCT FROM participants.conv_id
), placed AS (
    SELECT *, sum(length(message)) OVER (PARTITION BY conv_id, participant, part ORDER BY place) AS reached FROM messages
)
SELECT conv_id, participant, part, count(*)::INTEGER AS n_turns, string_agg(message, '' ORDER BY place) AS text,
    coalesce(list(
        {'start': (reached - length(message) + length(header))::INTEGER, 'end': (reached - 1)::INTEGER} ORDER BY place
    ) FILTER (own), []) AS mask
FROM placed GROUP BY conv_id, participant, part
