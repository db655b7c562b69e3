-- An aggregate: the users at each of the five stages.
[coalesce(sum(visitors), 0), coalesce(sum(registrations), 0), coalesce(sum(trials), 0),
 coalesce(sum(payments), 0), coalesce(sum(renewals), 0)]::BIGINT[]
