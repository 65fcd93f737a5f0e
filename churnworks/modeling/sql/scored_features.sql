-- Each row of `features` with its matching terms and its score under each stored version.
WITH matched AS (
    SELECT features.*,
           (SELECT list(term) FROM model_terms term
            WHERE if(category IS NOT NULL,
                     texts[feature] = category,
                     numbers[feature] IS NOT NULL
                         AND (lower_bound IS NULL OR numbers[feature] >= lower_bound)
                         AND (upper_bound IS NULL OR numbers[feature] < upper_bound))) AS terms
    FROM (SELECT *,
                 MAP {'canal': canal, 'country': country, 'platform': platform} AS texts,
                 MAP {'age_group': age_group, 'gender': gender, 'order_count': order_count,
                      'total_amount': total_amount, 'total_item': total_item,
                      'event_count': event_count, 'session_count': session_count,
                      'days_since_creation': days_since_creation,
                      'days_since_last_activity': days_since_last_activity,
                      'days_last_event': days_last_event} AS numbers
          FROM features) features),
by_version AS (
    SELECT matched.* EXCLUDE (terms, texts, numbers), model_version, base_points,
           [term FOR term IN terms IF term.model_version = stored.model_version] AS terms
    FROM matched, model_versions stored)
SELECT * EXCLUDE (base_points),
       (base_points + coalesce(list_sum([term.points FOR term IN terms]), 0))::BIGINT AS score,
       1 / (1 + exp(-score / 1000)) AS churn_probability,
       (score >= 0)::DOUBLE AS churn_prediction
FROM by_version
