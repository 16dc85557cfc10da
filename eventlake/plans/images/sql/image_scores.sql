-- Every class's logit, score and rank for every valid image.
-- uses: image_features
WITH logits AS (
    SELECT url, class.id AS class_id, class.bias + list_dot_product(class.weights, features) AS logit
    FROM (
        SELECT *, unnest((
            SELECT list({id: class_index::INT, bias: bias::DOUBLE, weights: weights::DOUBLE[]}) FROM model_weights
        )) AS class
        FROM image_features
    )
), odds AS (
    SELECT *, exp(logit - max(logit) OVER (PARTITION BY url)) AS weight FROM logits
), scores AS (
    SELECT url, class_id, logit, (weight / sum(weight) OVER (PARTITION BY url))::FLOAT AS score FROM odds
)
SELECT *, row_number() OVER (PARTITION BY url ORDER BY score DESC, class_id DESC) AS rank_no FROM scores
