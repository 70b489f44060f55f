-- The broker records with key and payload as text. DuckDB refuses invalid UTF-8, so such bytes are
-- cut, in hexadecimal, into the longest starts of a sequence; each broken one becomes U+FFFD.
WITH decoded AS (
    SELECT *, list_transform([message_key, message_value], lambda data: coalesce(
        try(decode(data)),
        array_to_string(list_transform(
            regexp_extract_all(hex(data),
                '(C[2-9A-F]|D.|E0[AB].|E[1-9A-CEF][89AB].|ED[89].)([89AB].)?'
                || '|(F0[9AB].|F[1-3][89AB].|F48.)([89AB].){0,2}|..'),
            lambda part: coalesce(try(decode(unhex(part))), chr(65533))
        ), '')
    )) AS texts
    FROM broker_records
)
SELECT * EXCLUDE (texts), texts[1] AS key_text, texts[2] AS payload FROM decoded
