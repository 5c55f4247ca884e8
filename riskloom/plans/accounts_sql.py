"""DuckDB reference queries for the account jobs that need no sequential conflict resolution."""

ACCOUNTS_AFTER_ROLE_CHANGES = """
SELECT user_id, username, email,
    if(count(call_id) = 0, user_role, last(new_role ORDER BY called_at, call_id)) AS user_role,
    created_at, count(call_id) AS n_changes
FROM app_users LEFT JOIN (
    SELECT DISTINCT call_id, called_at, user_id, new_role FROM account_calls
    WHERE call_kind = 'set_role' AND (new_role IS NULL OR length(new_role) <= 20)) USING (user_id)
GROUP BY user_id, username, email, app_users.user_role, created_at"""

SIGN_UP_ERRORS = r"""
SELECT * FROM (
    SELECT DISTINCT call_id, unnest(['username', 'email']) AS field_name, unnest([
        if(regexp_matches(username, '\S'), NULL, 'Username is required'),
        CASE WHEN regexp_matches(email, '\S+@\S+\.\S+') THEN NULL
            WHEN regexp_matches(email, '\S') THEN 'Email is invalid'
            ELSE 'Email is required' END]) AS message
    FROM account_calls WHERE call_kind = 'register')
WHERE message IS NOT NULL""".replace(r"\S", r"[^\t-\r\p{Z}\x{FEFF}]")
