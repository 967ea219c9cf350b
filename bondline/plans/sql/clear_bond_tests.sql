-- Feature rows whose target is clearly outside the borderline band 9..13.
SELECT site, bucket, target, label FROM ({bond_features_per_test}) WHERE target < 9 OR target > 13
