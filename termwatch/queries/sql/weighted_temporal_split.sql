-- Each snapshot row's split and class weight.
-- uses: feature_table
SELECT student_id, term_code, target,
       CASE term_code WHEN 'B23C' THEN 'validation' WHEN 'B23Q' THEN 'test' ELSE 'train' END
           AS split_name,
       CASE WHEN term_code < 'B23C' AND target = 1
            THEN (SELECT sum(1 - target) / sum(target) FROM feature_table WHERE term_code < 'B23C')
            ELSE 1 END AS class_weight
FROM feature_table
WHERE term_code <= 'B23C' OR term_code = 'B23Q'
