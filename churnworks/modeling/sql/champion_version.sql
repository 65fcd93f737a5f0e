SELECT arg_max(model_version, change_id) FROM model_aliases WHERE alias_name = 'Champion'
