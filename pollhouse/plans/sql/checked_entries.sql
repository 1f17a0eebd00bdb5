-- Every landed entry with its typed values, and with a reason if it is faulty.
WITH entries AS MATERIALIZED {{landed_entries}},
nested AS MATERIALIZED (
    SELECT file_id, entity, entry_key, holder, n.key AS name, arg_max(n.value, n.id) AS value
    FROM (SELECT *, unnest(['Results', 'Survey_Period']) AS holder FROM entries) e,
        json_each(e.fields[holder]) n
    WHERE entity = 'surveys' AND json_type(e.fields[holder]) = 'OBJECT'
    GROUP BY ALL
), parts AS (
    SELECT file_id, entity, entry_key,
        list({
            party_id: CASE WHEN regexp_full_match(name, '0|[1-9][0-9]{0,17}') THEN try_cast(name AS BIGINT) END,
            percent: CASE
                WHEN regexp_full_match(
                    value ->> '$', ' *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *')
                THEN try_cast(value ->> '$' AS DOUBLE) END
        }) FILTER (holder = 'Results') AS results,
        any_value(value) FILTER (holder = 'Survey_Period' AND name = 'Date_Start') AS started,
        any_value(value) FILTER (holder = 'Survey_Period' AND name = 'Date_End') AS ended
    FROM nested
    GROUP BY ALL
), typed AS (
    SELECT *,
        [fields['Institute_ID'], fields['Parliament_ID'], fields['Method_ID'],
            fields['Tasker_ID'], fields['Surveyed_Persons']] AS integer_fields,
        [fields['Date'], started, ended] AS date_fields,
        [CASE WHEN regexp_full_match(v ->> '$', ' *-?[0-9]{1,18} *')
            THEN try_cast(v ->> '$' AS BIGINT) END FOR v IN integer_fields] AS integers,
        [CASE WHEN regexp_full_match(v ->> '$', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND (v ->> '$') >= '0001'
            THEN try_cast(v ->> '$' AS DATE) END FOR v IN date_fields] AS dates
    FROM entries LEFT JOIN parts USING (file_id, entity, entry_key)
)
SELECT file_id, entity, landed_at, entry_key, try_cast(entry_key AS BIGINT) AS member_id,
    CASE
        WHEN NOT regexp_full_match(entry_key, '0|[1-9][0-9]{0,17}') THEN 'bad_id'
        WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
        WHEN entity <> 'surveys' THEN CASE
            WHEN fields['Name'] IS NULL
                OR entity IN ('parliaments', 'parties') AND fields['Shortcut'] IS NULL
                OR entity = 'parliaments' AND fields['Election'] IS NULL
            THEN 'missing_field' END
        WHEN fields['Results'] IS NULL OR fields['Results']::VARCHAR = '{}' THEN NULL
        WHEN results IS NULL
            OR len([r FOR r IN results IF r.party_id >= 0 AND isfinite(r.percent)]) < len(results)
            THEN 'bad_results'
        WHEN list_count(integer_fields) + list_count(date_fields) < 8 THEN 'missing_field'
        WHEN list_count(integers) < 5 THEN 'bad_integer'
        WHEN list_count(dates) < len([v FOR v IN date_fields IF json_type(v) <> 'NULL'])
            THEN 'bad_date'
    END AS reason,
    fields['Name'] ->> '$' AS name,
    CASE WHEN entity IN ('parliaments', 'parties') THEN fields['Shortcut'] ->> '$' END AS shortcut,
    CASE WHEN entity = 'parliaments' THEN fields['Election'] ->> '$' END AS election,
    [{
        survey_id: member_id, party_id: r.party_id,
        institute_id: integers[1], parliament_id: integers[2],
        method_id: integers[3], tasker_id: integers[4],
        survey_result_by_percent: r.percent,
        survey_publish_date: dates[1], survey_start_date: dates[2], survey_end_date: dates[3],
        total_surveyees: integers[5]
    } FOR r IN coalesce(results, [])] AS result_rows
FROM typed
