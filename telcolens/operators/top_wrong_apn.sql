-- Ten most frequent unhealthy APN mapping values among VoLTE rows of 2025-01-10.
SELECT coalesce(EpsIndMappingContextId, '') AS EpsIndMappingContextId, count(*)::BIGINT AS rows
FROM subscriber_snapshot
WHERE CDRtime = DATE '2025-01-10' AND TICK = '215'
  AND coalesce(EpsIndMappingContextId, '') NOT IN ('15$2008300586', '15$1008300586')
GROUP BY 1 ORDER BY rows DESC, 1 LIMIT 10
