SELECT sum(leaf_value * coalesce(list_product([step.share FOR step IN path]), 1)) FROM $leaves
