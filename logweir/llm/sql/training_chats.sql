WITH turns AS (
    SELECT DISTINCT conv_id, turn,
           coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
    WHERE conv_id IS NOT NULL
),
digests AS (SELECT *, sha256(concat_ws(':', length(role), role, text)) AS digest FROM turns),
wholes AS (
    SELECT conv_id, string_agg(digest, '' ORDER BY turn NULLS LAST, digest) AS whole
    FROM digests GROUP BY conv_id
),
maximal AS (
    SELECT conv_id FROM wholes own
    WHERE NOT EXISTS (
        FROM wholes other
        WHERE other.whole[:64] = own.whole[:64] AND starts_with(other.whole, own.whole)
          AND (other.whole != own.whole OR other.conv_id < own.conv_id))
),
pieces AS (
    SELECT conv_id, role, turn, digest,
           dense_rank() OVER (PARTITION BY conv_id ORDER BY coalesce(turn, 0) // 4096) - 1 AS part,
           '<|im_start|>' || regexp_replace(role, '<(\|im_(start|end)\|>)', '<' || chr(8203) || '\1', 'g')
               || chr(10) AS head,
           regexp_replace(text, '<(\|im_(start|end)\|>)', '<' || chr(8203) || '\1', 'g')
               || '<|im_end|>' || chr(10) AS body
    FROM digests JOIN maximal USING (conv_id)
),
placed AS (
    SELECT *, (sum(length(head || body))
               OVER (PARTITION BY conv_id, part ORDER BY turn NULLS LAST, digest))::BIGINT AS stop
    FROM pieces
)
SELECT conv_id, part::INTEGER AS part, count(*) AS n_turns,
       string_agg(head || body, '' ORDER BY stop) AS text,
       coalesce(list({'start': stop - length(body), 'end': stop} ORDER BY stop)
                FILTER (role = 'assistant'), []) AS trained_spans
FROM placed
GROUP BY ALL
