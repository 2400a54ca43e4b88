"""DuckDB reference queries used to test the corpus operators that can be expressed in SQL."""

# Each turn adds 32 marker characters, and each special token in it is escaped with a backslash.
CONVERSATION_DIGESTS_SQL = r"""
    WITH turns AS (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
        FROM conversations),
    joined AS (
        SELECT conv_id, count(*) AS n_turns,
               string_agg(role || chr(10) || text || chr(10), ''
                          ORDER BY turn NULLS LAST, role, text) AS lines,
               coalesce(string_agg(text, '' ORDER BY turn NULLS LAST, role, text)
                        FILTER (role = 'assistant'), '') AS loss
        FROM turns GROUP BY conv_id)
    SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(loss) AS loss_chars,
           sha256(loss) AS loss_sha256,
           length(lines) + (32 - 2) * n_turns + len(regexp_extract_all(
               lines, '<\\*(\|(im_start|im_sep|im_end|endoftext)\||/?s)>|\[\\*/?INST\]'))
               AS formatted_chars
    FROM joined"""
