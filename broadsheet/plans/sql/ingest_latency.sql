SELECT channel, day, n AS article_count,
       delays[(50 * n + 99) // 100] AS p50_seconds,
       delays[(95 * n + 99) // 100] AS p95_seconds,
       delays[(99 * n + 99) // 100] AS p99_seconds,
       delays[n] AS max_seconds,
       len(list_filter(delays, lambda delay: delay >= 300)) AS over_target
FROM (SELECT channel, day, count(*) AS n,
             list_sort(list((epoch_us(consumer_ts) - epoch_us(fetched_ts)) / 1e6)) AS delays
      FROM $articles WHERE fetched_ts IS NOT NULL AND consumer_ts IS NOT NULL GROUP BY ALL)
