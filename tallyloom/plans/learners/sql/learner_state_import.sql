SELECT file_id, site_id, status,
       len({{elements|doc -> 'completedModules'}})::INTEGER AS modules_done,
       len({{elements|doc -> 'reflections'}})::INTEGER AS reflections,
       len({{elements|doc -> 'toolHistory'}})::INTEGER AS tool_entries,
       len({{elements|doc -> 'decisionJournal'}})::INTEGER AS decisions,
       CASE WHEN json_type(doc -> '$.biasResults.scores') = 'OBJECT' THEN coalesce(
           list_sum([{{integer|score}} FOR score IN json_extract(doc, '$.biasResults.scores.*')]), 0)::BIGINT
       END AS bias_hits,
       {{string|doc -> 'lastVisitedAt'}} AS last_visited_at
FROM {{checked_states}} WHERE status = 'imported'
UNION ALL BY NAME SELECT file_id, site_id, status FROM {{checked_states}} WHERE status <> 'imported'
