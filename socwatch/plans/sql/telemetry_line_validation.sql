WITH {parsed_samples}
SELECT line_id, reject_reason FROM validated
