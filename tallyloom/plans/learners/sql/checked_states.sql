-- The learners' exported states, each with its status.
(SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(doc -> 'version') IN ('UBIGINT', 'DOUBLE')
                    AND try_cast(doc -> 'version' AS DOUBLE) = 1
                THEN 'imported' ELSE 'wrong_version' END AS status
 FROM {{saved_documents|learner_state}})
