-- uses: current_features as features, scored_features, champion_version
SELECT * FROM scored_features WHERE model_version = (FROM champion_version)
